"""The seven business reports. Each is returned sorted, with ties broken by its key.

Events are pre-aggregated per campaign or user before any join, so each join key appears only once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from adtally.functions.metrics import clicks, impressions, rounded_ratio, sums, total
from adtally.functions.times import Period


def top_campaigns_by_ctr(
    events: DataFrame,
    campaigns: DataFrame,
    advertisers: DataFrame,
    period: Period,
    n: int = 5,
) -> DataFrame:
    """Return the top ``n`` campaigns by rounded click-through rate, with no minimum impression count."""
    return (
        _campaign_totals(events, campaigns, period)
        .join(advertisers, "advertiser_id")
        .select(
            "campaign_id",
            "campaign_name",
            "advertiser_name",
            "impressions",
            "clicks",
            "total_spend",
            _rounded_ctr(),
        )
        .orderBy(desc("ctr_percent"), "campaign_id")
        .limit(n)
    )


def top_advertisers_by_spend(
    events: DataFrame,
    campaigns: DataFrame,
    advertisers: DataFrame,
    period: Period,
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` advertisers by spend, with their impression and click counts."""
    return (
        _campaign_totals(events, campaigns, period)
        .join(advertisers, "advertiser_id")
        .groupBy("advertiser_name")
        .agg(*sums("impressions", "clicks"), total("total_spend").alias("total_spend"))
        .orderBy(desc("total_spend"), "advertiser_name")
        .limit(n)
    )


def campaign_cost_efficiency(
    events: DataFrame, campaigns: DataFrame, period: Period
) -> DataFrame:
    """Return each campaign's cost per click (null without clicks) and cost per thousand impressions."""
    return (
        _campaign_totals(events, campaigns, period)
        .select(
            "campaign_id",
            "campaign_name",
            rounded_ratio("total_spend", "clicks", 2).alias("cpc"),
            rounded_ratio("total_spend", "impressions", 2, times=1000).alias("cpm"),
        )
        .orderBy("cpm", "campaign_id")
    )


def top_locations_by_revenue(
    events: DataFrame, period: Period, n: int = 10
) -> DataFrame:
    """Return the top ``n`` locations by click revenue, attributed to where each ad was served."""
    return (
        events.filter(period.holds("ts") & col("was_clicked"))
        .groupBy("location_name")
        .agg(total("ad_revenue").alias("total_revenue"))
        .orderBy(desc("total_revenue"), "location_name")
        .limit(n)
    )


def top_users_by_clicks(events: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` known users by all-time click count."""
    return (
        events.filter("was_clicked")
        .groupBy("user_id")
        .agg(clicks())
        .join(users, "user_id", "left_semi")
        .orderBy(desc("clicks"), "user_id")
        .limit(n)
    )


def campaigns_near_budget(
    campaigns: DataFrame, threshold: Decimal = Decimal("0.8")
) -> DataFrame:
    """Return campaigns whose booked spend (budget minus remaining) as a fraction of budget exceeds ``threshold``."""
    budget, spent = col("budget"), col("spent")
    spend_threshold = budget * lit(Decimal(str(threshold)))
    return (
        campaigns.withColumn("spent", budget - col("remaining_budget"))
        .filter(
            ((budget > 0) & (spent > spend_threshold))
            | ((budget < 0) & (spent < spend_threshold))
        )
        .select(
            "campaign_id",
            "campaign_name",
            "budget",
            "spent",
            rounded_ratio("spent", "budget", 2, times=100).alias("percent_spent"),
        )
        .orderBy(desc("percent_spent"), "campaign_id")
    )


def device_ctr(events: DataFrame) -> DataFrame:
    """Return the all-time click-through rate per device. Events with a null device form one group."""
    return (
        events.groupBy("device")
        .agg(impressions(), clicks())
        .select("*", _rounded_ctr())
        .orderBy(desc("ctr_percent"), "device")
    )


def _campaign_totals(
    events: DataFrame, campaigns: DataFrame, period: Period
) -> DataFrame:
    return (
        events.filter(period.holds("ts"))
        .groupBy("campaign_id")
        .agg(impressions(), clicks(), total("ad_cost").alias("total_spend"))
        .join(campaigns, "campaign_id")
    )


def _rounded_ctr() -> Column:
    return (
        rounded_ratio("clicks", "impressions", 2, times=100)
        .cast("decimal(5,2)")
        .alias("ctr_percent")
    )
