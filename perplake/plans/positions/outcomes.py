"""Outcome statistics for closed positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from perplake.functions.amounts import totals
from perplake.functions.periods import month_start
from perplake.operators.ranking import exact_median
from perplake.sources.feeds import POSITION_VERSIONS
from perplake.workspace import materialize


def summarise_closed_positions(positions: DataFrame) -> DataFrame:
    """Compute outcome counts, PnL and the exact median holding time per asset and closing month.

    `positions` must contain only the latest version of each position.
    """
    group_cols = ["asset", "month_start"]
    stats_by_duration = materialize(
        positions.filter("NOT is_open AND asset IS NOT NULL AND close_ts IS NOT NULL")
        .groupBy(
            "asset",
            month_start("close_ts").alias("month_start"),
            expr("close_ts - open_ts AS held_for"),
        )
        .agg(
            count("*").alias("closed"),
            expr("count_if(pnl_with_fees_paid > 0) AS profitable"),
            count_if("is_liquidated").alias("liquidated"),
            *totals("pnl_with_fees_paid"),
        )
    )
    medians = exact_median(
        stats_by_duration.filter("held_for IS NOT NULL"),
        group_cols,
        "held_for",
        "closed",
    )
    return (
        stats_by_duration.groupBy(*group_cols)
        .agg(*totals("closed", "profitable", "liquidated", "pnl_with_fees_paid"))
        .join(
            medians.withColumnRenamed("median", "median_holding_seconds"),
            group_cols,
            "left",
        )
    )


def position_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed, profitable and liquidated position counts and the median holding time per market and month."""
    columns = (
        "asset",
        "is_open",
        "is_liquidated",
        "open_ts",
        "close_ts",
        "pnl_with_fees_paid",
    )
    return summarise_closed_positions(POSITION_VERSIONS.read(spark, data_dir, *columns))
