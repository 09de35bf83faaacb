"""Daily trading volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from perplake.functions.amounts import total, totals
from perplake.functions.periods import utc_day
from perplake.functions.trading import NOTIONAL_INPUTS, notional
from perplake.operators.reshape import get_last_rows
from perplake.sinks.reports import write_csv
from perplake.sources.feeds import AGGREGATE_STATS, TRADES
from perplake.workspace import materialize, resolve_run_folder

# Exclusive lower bound for reported minute statistics: 2022-06-01 06:00 UTC.
MINUTES_AFTER_TS = 1_654_063_200


def with_trailing_volume(daily: DataFrame, days: int) -> DataFrame:
    """Add the rolling sum of `volume` over the last `days` rows, ordered by `day`; null until the window is full."""
    trailing_window = Window.orderBy("day").rowsBetween(1 - days, 0)
    is_full = count("*").over(trailing_window) == days
    return daily.withColumn(
        "volume_trailing", when(is_full, F.sum("volume").over(trailing_window))
    )


def sum_trailing_volume(trades: DataFrame, days: int) -> DataFrame:
    """Compute daily volume and its rolling sum over the last `days` trading days (null until the window is full)."""
    return with_trailing_volume(
        trades.groupBy(utc_day("ts").alias("day")).agg(
            total(notional()).alias("volume")
        ),
        days,
    )


def trailing_volume(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Return daily notional volume and its trailing sum, which smooths out weekly seasonality."""
    return sum_trailing_volume(
        TRADES.read(spark, data_dir, "ts", **NOTIONAL_INPUTS), days
    )


def roll_up_minutes(minute_buckets: DataFrame) -> DataFrame:
    """Sum volume and trades per UTC day."""
    return minute_buckets.groupBy(utc_day("ts").alias("day")).agg(
        *totals("volume", "trades")
    )


def daily_volume_from_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    after_ts: int = MINUTES_AFTER_TS,
    recent_days: int = 60,
) -> DataFrame:
    """Roll up the indexer's one-minute buckets to daily volume and trades. Write the latest days to `recent_volume`."""
    buckets = AGGREGATE_STATS.read(spark, data_dir, "feed", "ts", "volume", "trades")
    daily = materialize(
        roll_up_minutes(
            buckets.filter((col("feed") == "minute") & (col("ts") > after_ts))
        )
    )
    write_csv(
        get_last_rows(daily, "day", recent_days),
        f"{resolve_run_folder(spark, 'volume', output_dir)}/recent_volume",
    )
    return daily
