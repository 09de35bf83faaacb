"""Funding accrued per position, recomputed from the market's cumulative funding index."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, row_number

from perplake.functions.amounts import net, total
from perplake.operators.running import with_range_buckets, with_latest_value
from perplake.plans.markets.funding import funding_by_second
from perplake.sources.feeds import FUNDING_RATES, TRADES


def _with_accrual(
    rows: DataFrame, order: WindowSpec, held: str, index_then: str, index_now: str
) -> DataFrame:
    """Add `accrual`: the previous row's `held` size times the index change since that row, or null if any is null."""
    lagged = rows.withColumns(
        {"held": lag(held).over(order), "index_then": lag(index_then).over(order)}
    )
    return lagged.withColumn(
        "accrual", col("held").cast("double") * net(index_now, less=["index_then"])
    )


def accrue_funding(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Sum the funding accrued between consecutive trades per position, and count the priced and skipped intervals.

    Accruals are computed within equal-sized range buckets first, then across bucket boundaries using one summary row
    per position and bucket.
    """
    valid_trades = trades.dropna(subset=["position_id", "asset", "ts"])
    with_index = with_latest_value(
        valid_trades,
        funding_by_second(updates, "funding"),
        ["asset"],
        "funding",
        unique="id",
    )
    bucket_window = Window.partitionBy("position_id", "span").orderBy("ts", "id")
    bucket_summaries = (
        with_range_buckets(with_index, ["position_id", "ts", "id"], "span")
        .withColumn("place", row_number().over(bucket_window))
        .transform(_with_accrual, bucket_window, "position_size", "funding", "funding")
        .groupBy("position_id", "span")
        .agg(
            count("*").alias("trades"),
            count("accrual").alias("inner_intervals"),
            F.sum("accrual").alias("inner_accrual"),
            min_by("funding", "place").alias("first_index"),
            max_by("funding", "place").alias("last_index"),
            max_by("position_size", "place").alias("last_size"),
        )
    )
    position_window = Window.partitionBy("position_id").orderBy("span")
    interval_count = F.sum("inner_intervals") + count("accrual")
    return (
        _with_accrual(
            bucket_summaries, position_window, "last_size", "last_index", "first_index"
        )
        .groupBy("position_id")
        .agg(
            interval_count.alias("intervals"),
            (F.sum("trades") - 1 - interval_count).alias("skipped"),
            (total("inner_accrual") + total("accrual")).alias("funding"),
        )
    )


def position_funding_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funding each position earned or paid between its trades, and the number of unpriced intervals."""
    trades = TRADES.read(spark, data_dir, "position_id", "asset", "ts", "position_size")
    return accrue_funding(
        trades,
        FUNDING_RATES.scan(
            spark, data_dir, "asset", "ts", "sequence_length", "funding"
        ),
    )
