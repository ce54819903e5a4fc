"""Spend analytics: budget pacing, reconciliation, return on spend and rolling rankings.

Events are pre-aggregated per campaign and day or month, so windows run over daily or monthly rows, not events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from adtally.functions.metrics import impressions, total, sum_or_zero
from adtally.operators.skew import (
    skew_aware_join,
    with_running_totals,
    spread,
    top_n_per_group,
)
from adtally.sources.scratch import stash
from adtally.tables import TOTAL_TYPE


def budget_pacing(campaign_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare each campaign's running spend on its active days with its budget and a linear spending plan.

    A ``pace`` above 1 means that the budget will run out before the end date. ``planned_spend`` is null
    without a budget and a valid date range.
    """
    daily_spend = campaign_days.select(
        "campaign_id",
        col("event_date").alias("day"),
        zeroifnull("spend").alias("day_spend"),
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy("day")
    duration_days = datediff("end_date", "start_date") + 1
    elapsed_days = least(
        greatest(datediff("day", "start_date") + 1, lit(0)), duration_days
    )
    return (
        daily_spend.withColumn(
            "running_spend", F.sum("day_spend").over(cumulative_window).cast(TOTAL_TYPE)
        )
        .join(campaigns, "campaign_id")
        .withColumn(
            "planned_spend",
            when(
                duration_days > 0,
                col("budget").cast("double") * elapsed_days / duration_days,
            ),
        )
        .select(
            "campaign_id",
            "day",
            "day_spend",
            "running_spend",
            (col("budget") - col("running_spend"))
            .cast(TOTAL_TYPE)
            .alias("budget_left"),
            "planned_spend",
            try_divide("running_spend", "planned_spend").alias("pace"),
        )
    )


def budget_reconciliation(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Reconcile each campaign's booked spend with its event costs, and total the events outside its date range."""
    is_out_of_range = (col("day") < col("start_date")) | (col("day") > col("end_date"))
    booked_spend = (
        (col("budget") - col("remaining_budget")).cast(TOTAL_TYPE).alias("booked_spend")
    )
    events_by_day = events.groupBy("campaign_id", to_date("ts").alias("day"))
    daily_totals = events_by_day.agg(impressions(), total("ad_cost").alias("spend"))
    return (
        campaigns.join(daily_totals, "campaign_id", "left")
        .groupBy("campaign_id", booked_spend)
        .agg(
            sum_or_zero("spend").alias("event_spend"),
            F.sum(when(is_out_of_range, col("impressions")).otherwise(0)).alias(
                "outside_impressions"
            ),
            sum_or_zero(when(is_out_of_range, col("spend"))).alias("outside_spend"),
        )
        .select(
            "campaign_id",
            "booked_spend",
            "event_spend",
            (col("event_spend") - col("booked_spend"))
            .cast(TOTAL_TYPE)
            .alias("difference"),
            "outside_impressions",
            "outside_spend",
        )
    )


def advertiser_return_on_spend(
    events: DataFrame, campaigns: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Return each advertiser's monthly spend, click revenue, return on spend, spend change and spend rank."""
    monthly_totals = stash(
        events.filter("ts IS NOT NULL")
        .groupBy("campaign_id", trunc(to_date("ts"), "month").alias("month"))
        .agg(
            total("ad_cost").alias("spend"),
            total(expr("IF(was_clicked, ad_revenue, NULL)")).alias("revenue"),
        )
        .join(campaigns.join(advertisers, "advertiser_id"), "campaign_id")
        .groupBy("advertiser_id", "month", "advertiser_name")
        .agg(
            sum_or_zero("spend").alias("spend"), sum_or_zero("revenue").alias("revenue")
        )
    )
    # A per-month window would hold every advertiser, so derive ranks from running counts over distinct spend values.
    spend_counts = monthly_totals.groupBy("month", "spend").agg(
        count("*").alias("tied")
    )
    ranks = with_running_totals(
        spend_counts, ["month"], [desc("spend")], {"through": col("tied")}
    ).selectExpr("month", "spend", "CAST(through - tied + 1 AS int) AS spend_rank")
    advertiser_window = Window.partitionBy("advertiser_id").orderBy("month")
    is_consecutive_month = lag("month").over(advertiser_window) == add_months(
        "month", -1
    )
    trends = monthly_totals.withColumns(
        {
            "return_on_spend": try_divide(col("revenue").cast("double"), "spend"),
            "spend_change": when(
                is_consecutive_month,
                col("spend") - lag("spend").over(advertiser_window),
            ).cast(TOTAL_TYPE),
        }
    )
    return skew_aware_join(trends, ranks, ["month", "spend"]).select(
        *trends.columns, "spend_rank"
    )


def rolling_top_advertisers(
    advertiser_days: DataFrame, days_back: int = 30, n: int = 5
) -> DataFrame:
    """For each day with spend, return the top ``n`` advertisers by spend over it and the prior ``days_back`` days."""
    advertiser_days = stash(advertiser_days)
    day_offsets = explode(sequence(lit(0), lit(days_back))).alias("days_later")
    active_days = advertiser_days.select(col("spend_date").alias("as_of")).distinct()
    # Partition by advertiser first, so that the rows exploded for each window aggregate without a shuffle.
    rolling_spend = (
        spread(advertiser_days, "advertiser_id")
        .select("*", day_offsets)
        .groupBy("advertiser_id", date_add("spend_date", "days_later").alias("as_of"))
        .agg(sum_or_zero("total_spend").alias("total_spend"))
    )
    return (
        top_n_per_group(
            rolling_spend, ["as_of"], [desc("total_spend"), "advertiser_id"], n
        )
        .join(active_days, "as_of")
        .select("as_of", "position", "advertiser_id", "total_spend")
    )
