"""Recommend active campaigns to users with a click history.

A score is proportional to a user's expected clicks on a campaign: the campaign's base score
(``appeal``), multiplied by one lift if it targets any of the user's interests and by another if it
targets the user's country. Both lifts are estimated from past clicks.

To avoid a cross join of users and campaigns, campaigns are ranked by base score within each targeting
key (``shelf``): an (interest, country) pair in which either part may be a wildcard. A user's best
campaigns must rank near the top for one of the user's keys, so taking a few candidates per key gives
the exact top of the full ranking.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    least,
    lit,
    product,
    struct,
    to_date,
    when,
)

from adtally.functions.metrics import clicks, impressions
from adtally.functions.times import timestamp_literal
from adtally.operators.skew import (
    skew_aware_join,
    with_running_totals,
    salted_lookup,
    spread,
    top_n_per_group,
)
from adtally.operators.targeting import with_interests
from adtally.session import run_concurrently
from adtally.sources.scratch import stash

# A campaign's recent daily impression rate is extrapolated over the horizon, or until its end date.
RECENT_DAYS = 21
HORIZON_DAYS = 21
# Prior strength: at this many expected clicks, a campaign's own CTR and the global CTR are weighted equally.
PRIOR_CLICKS = 5
_RANKS_PER_BLOCK = 1000
_MATCH_CONDITIONS = {
    "interest": "arrays_overlap(targeted_interests, interests) IS TRUE",
    "location": "(targeting_location_id = location_id) IS TRUE",
}


def recommend_campaigns(
    events: DataFrame,
    targets: DataFrame,
    users: DataFrame,
    user_interests: DataFrame,
    as_of: date,
    n: int = 5,
) -> DataFrame:
    """For each user who clicked before ``as_of``, return the top ``n`` campaigns they have not clicked.

    Only events before ``as_of`` are used. A campaign is eligible if it has at least one such event
    and has not ended by ``as_of``.
    """
    past_events = events.filter(col("ts") < timestamp_literal(as_of))
    clicked_pairs, campaign_history = run_concurrently(
        events.sparkSession,
        [
            lambda: stash(
                past_events.filter("was_clicked")
                .select("user_id", "campaign_id")
                .distinct()
            ),
            lambda: stash(
                _aggregate_campaign_history(past_events, as_of).join(
                    targets, "campaign_id"
                )
            ),
        ],
    )
    clickers = (
        clicked_pairs.groupBy("user_id")
        .count()
        .join(users.select("user_id", "location_id"), "user_id", "left")
    )
    clickers = stash(with_interests(clickers, user_interests, "user_id", "interests"))
    campaigns = stash(_with_audience_shares(campaign_history, clickers))
    lifts = _estimate_lifts(
        clicked_pairs.join(clickers, "user_id").join(campaigns, "campaign_id")
    )
    active_campaigns = _with_base_score(campaigns, lifts, as_of)
    score = col("appeal")
    for name, lift in lifts.items():
        score *= when(expr(_MATCH_CONDITIONS[name]), lift).otherwise(1.0)
    scored = (
        generate_candidates(
            clickers.withColumn("depth", col("count") + n), active_campaigns
        )
        .groupBy("user_id", "campaign_id")
        .agg(F.max(score).alias("score"))
        .join(clicked_pairs, ["user_id", "campaign_id"], "left_anti")
    )
    return top_n_per_group(
        scored, ["user_id"], [desc("score"), "campaign_id"], n
    ).select("user_id", "position", "campaign_id", "score")


def generate_candidates(users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Pair each user with the top ``depth`` campaigns by base score for each of the user's targeting keys."""
    exploded = campaigns.withColumn(
        "shelf", _explode_targeting_keys("targeted_interests", "targeting_location_id")
    )
    ranked = with_running_totals(
        stash(exploded), ["shelf"], [desc("appeal"), "campaign_id"], {"rank": lit(1)}
    )
    # Explode ranks in blocks, so that a user who clicked many campaigns is distributed across tasks.
    user_ranks = (
        users.selectExpr(
            "*", f"explode(sequence(1L, depth, {_RANKS_PER_BLOCK})) AS block"
        )
        .transform(spread, "user_id", "block")
        .withColumn("shelf", _explode_targeting_keys("interests", "location_id"))
        .selectExpr(
            "*",
            f"explode(sequence(block, least(depth, block + {_RANKS_PER_BLOCK - 1}))) AS rank",
        )
    )
    max_depth = users.agg(F.max("depth")).first()[0] or 0
    # Every user joins to the top ranks of the all-wildcard key, so these hot keys are salted unless
    # the campaign side can be broadcast.
    user_ranks, campaign_ranks = (
        df.withColumn("place", struct("shelf", "rank")).drop("shelf", "rank")
        for df in (user_ranks, ranked.filter(col("rank") <= max_depth))
    )
    return salted_lookup(
        user_ranks, stash(campaign_ranks), "place", "inner", unique="user_id"
    )


def _explode_targeting_keys(interests_column: str, location_column: str) -> Column:
    """Explode to one row per (interest, location) targeting key, using null as a wildcard."""
    locations_expr = f"array_distinct(array(NULL, {location_column}))"
    keys_expr = f"transform({locations_expr}, place -> struct(interest, place))"
    return explode(
        expr(
            f"flatten(transform(array_append({interests_column}, NULL), interest -> {keys_expr}))"
        )
    )


def _aggregate_campaign_history(past_events: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each campaign's impressions, clicks and recent daily impression rate, smoothed to stay above zero."""
    days_ago = datediff(lit(as_of), to_date("ts"))
    daily_rate = (count_if(days_ago <= RECENT_DAYS) + 0.5) / least(
        F.max(days_ago), lit(RECENT_DAYS)
    )
    return past_events.groupBy("campaign_id").agg(
        impressions(), clicks(), daily_rate.alias("impressions_per_day")
    )


def _with_audience_shares(campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Add the shares of ``users`` that match each campaign by location and, assuming independence, by interest."""
    share = count("*") / (users.count() + 1)
    by_interest = (
        users.selectExpr("explode(interests) AS interest_id")
        .groupBy("interest_id")
        .agg(share.alias("share"))
    )
    by_location = users.groupBy(col("location_id").alias("targeting_location_id")).agg(
        share.alias("location_share")
    )
    by_campaign = (
        campaigns.select(
            "campaign_id", explode("targeted_interests").alias("interest_id")
        )
        .join(by_interest, "interest_id")
        .groupBy("campaign_id")
        .agg(F.round(1 - product(1 - col("share")), 9).alias("interest_share"))
    )
    shares = skew_aware_join(
        campaigns.join(by_campaign, "campaign_id", "left"),
        by_location,
        "targeting_location_id",
        "left",
    )
    return shares.fillna(0.0, ["interest_share", "location_share"])


def _estimate_lifts(clicked_pairs: DataFrame) -> dict[str, float]:
    """Estimate the click lift for each match condition as a Mantel-Haenszel ratio, floored at 1."""
    ratio_exprs = [
        f"(1 + sum(IF({condition}, 1 - {name}_share, 0))) / (1 + sum(IF({condition}, 0, {name}_share))) AS {name}"
        for name, condition in _MATCH_CONDITIONS.items()
    ]
    lifts = clicked_pairs.selectExpr(*ratio_exprs).first().asDict()
    return {name: max(round(lift or 1.0, 6), 1.0) for name, lift in lifts.items()}


def _with_base_score(
    campaigns: DataFrame, lifts: dict[str, float], as_of: date
) -> DataFrame:
    """Return active campaigns with their base score: the expected future clicks without any targeting lift."""
    global_ctr = (
        campaigns.selectExpr("(sum(clicks) + 1) / (sum(impressions) + 2)").first()[0]
        or 0.5
    )
    smoothed_ctr = (col("clicks") + PRIOR_CLICKS) / (
        col("impressions") + PRIOR_CLICKS / global_ctr
    )
    days_left = least(datediff("end_date", lit(as_of)) + 1, lit(HORIZON_DAYS))
    base_score = col("impressions_per_day") * days_left * smoothed_ctr
    for name, lift in lifts.items():
        base_score /= 1 + col(f"{name}_share") * (lift - 1)
    return campaigns.filter(days_left > 0).select(
        "campaign_id",
        "targeted_interests",
        "targeting_location_id",
        base_score.alias("appeal"),
    )
