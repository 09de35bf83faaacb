"""Funding rates: the ongoing payments between longs and shorts that keep a perpetual future near its index price."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from perplake.functions.periods import DAY, floor_to, utc_day
from perplake.sources.feeds import FUNDING_RATES


def funding_by_second(
    updates: DataFrame, value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the latest non-null `value_col` per asset and second with updates, plus any `extra_aggs`."""
    return (
        updates.dropna(subset=["asset", value_col])
        .groupBy("asset", "ts")
        .agg(
            max_by(value_col, struct("sequence_length", "id")).alias(value_col),
            *extra_aggs,
        )
    )


def average_funding_by_day(updates: DataFrame) -> DataFrame:
    """Compute the update count, covered seconds, time-weighted average rate and closing rate per asset and day.

    Rates are weighted within each day first, so the window over a market's full history sees only one row per day.
    """
    intraday_window = Window.partitionBy("asset", "day_ts").orderBy("ts")
    rate_duration = coalesce(
        lead("ts").over(intraday_window), col("day_ts") + DAY
    ) - col("ts")
    daily_rates = (
        funding_by_second(updates, "funding_rate", count("*").alias("updates"))
        .withColumn("day_ts", floor_to("ts", DAY))
        .withColumn("held_for", rate_duration)
        .groupBy("asset", "day_ts")
        .agg(
            F.sum("updates").alias("updates"),
            F.sum("held_for").alias("own_seconds"),
            expr("sum(double(funding_rate) * held_for)").alias("own_weight"),
            max_by("funding_rate", "ts").alias("close_rate"),
        )
    )

    asset_window = Window.partitionBy("asset").orderBy("day_ts")
    day_range = sequence(
        "day_ts", coalesce(lead("day_ts").over(asset_window) - DAY, "day_ts"), lit(DAY)
    )
    forward_filled = daily_rates.withColumns(
        {"open_rate": lag("close_rate").over(asset_window), "days": day_range}
    ).select("*", posexplode("days").alias("days_later", "ts"))
    is_gap_day = col("days_later") > 0
    covered_seconds = when(is_gap_day | col("open_rate").isNotNull(), DAY).otherwise(
        col("own_seconds")
    )
    weighted_sum = expr(
        f"own_weight + coalesce(double(open_rate) * ({DAY} - own_seconds), 0)"
    )
    return forward_filled.select(
        "asset",
        utc_day("ts").alias("day"),
        when(is_gap_day, 0).otherwise(col("updates")).alias("updates"),
        covered_seconds.alias("covered_seconds"),
        when(is_gap_day, col("close_rate").cast("double"))
        .otherwise(weighted_sum / covered_seconds)
        .alias("avg_rate"),
        "close_rate",
    )


def funding_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-weighted average and closing funding rate per market and day, including days without updates."""
    return average_funding_by_day(
        FUNDING_RATES.read(
            spark, data_dir, "asset", "ts", "sequence_length", "funding_rate"
        )
    )
