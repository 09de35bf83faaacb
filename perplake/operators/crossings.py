"""Find the first time a value crosses a threshold, for many thresholds and start times at once.

A range join to all later values would pair each query with half of the history. Instead, lows and highs are
pre-aggregated into tiers of seconds, five-minute buckets and days. Each query moves to coarser tiers until a later
period reaches its threshold, then drills down into that period, scanning one short array per step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from perplake.functions.periods import DAY, floor_to
from perplake.operators.joins import adaptive_lookup_join
from perplake.workspace import materialize

# Bucket width of each tier. The last tier puts all of a key's days in a single bucket.
TIER_BUCKET_SECONDS = (300, DAY, None)


def _tier_bucket_start(ts_col: str, tier: int) -> Column:
    return (
        floor_to(ts_col, TIER_BUCKET_SECONDS[tier])
        if TIER_BUCKET_SECONDS[tier]
        else lit(0).cast("bigint")
    )


def _build_tiers(timeline: DataFrame, key: str, value: str) -> list[DataFrame]:
    """Build one DataFrame per tier, with a sorted `_periods` array for each key and bucket start (`_list`)."""
    periods = timeline.dropna(subset=[key, value]).groupBy(key, "ts")
    periods = periods.agg(F.min(value).alias("low"), F.max(value).alias("high"))
    tiers = []
    for tier in range(len(TIER_BUCKET_SECONDS)):
        buckets = periods.groupBy(
            key, _tier_bucket_start("ts", tier).alias("_list")
        ).agg(sort_array(collect_list(struct("ts", "low", "high"))).alias("_periods"))
        tiers.append(materialize(buckets))
        min_max_exprs = (
            "array_min(_periods.low) AS low",
            "array_max(_periods.high) AS high",
        )
        periods = tiers[-1].selectExpr(key, "_list AS ts", *min_max_exprs)
    return tiers


def with_first_crossing(
    queries: DataFrame, timeline: DataFrame, key: str, value: str
) -> DataFrame:
    """Add `crossed_ts`: the first timestamp after each query's `ts` at which `value` reaches `level` for its key.

    A crossing is `value <= level` when `falling` is true and `value >= level` otherwise. It is null if none occurs.
    """
    tiers = _build_tiers(timeline, key, value)
    result = queries.selectExpr("*", "bigint(NULL) AS crossed_ts", "0 AS _tier")
    is_crossing = (
        "period.ts > ts AND if(falling, period.low <= level, period.high >= level)"
    )
    upward_steps = [
        (tier, when(isnull("crossed_ts"), _tier_bucket_start("ts", tier)))
        for tier in range(len(tiers))
    ]
    downward_steps = [
        (tier, when(col("_tier") > tier, col("crossed_ts")))
        for tier in reversed(range(len(tiers) - 1))
    ]
    for tier, bucket_start in upward_steps + downward_steps:
        keyed = materialize(result).withColumn("_list", bucket_start)
        joined = adaptive_lookup_join(
            keyed, tiers[tier], [key, "_list"], spread_by=queries.columns
        )
        result = joined.withColumn(
            "_found", expr(f"get(filter(_periods, period -> {is_crossing}), 0).ts")
        ).selectExpr(
            *queries.columns,
            "coalesce(_found, crossed_ts) AS crossed_ts",
            f"nvl2(_found, {tier}, _tier) AS _tier",
        )
    return result.drop("_tier")
