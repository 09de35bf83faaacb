"""Open interest: the total size of open positions, by side."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lead, sequence

from perplake.functions.amounts import net, sum_by_sign
from perplake.functions.periods import utc_day
from perplake.operators.versions import get_latest_records
from perplake.sources.feeds import POSITION_VERSIONS


def _build_open_intervals(versions: DataFrame) -> DataFrame:
    """Return each open end-of-day position state, valid from `day` until `replaced_on` (null if still current)."""
    position_window = Window.partitionBy("id").orderBy("day")
    return (
        get_latest_records(
            versions.withColumn("day", utc_day("ts")), ["id", "day"], ["block"]
        )
        .withColumn("highest_block", F.max("block").over(position_window))
        .filter("block = highest_block")
        .withColumn("replaced_on", lead("day").over(position_window))
        .filter("is_open AND asset IS NOT NULL AND size IS NOT NULL")
    )


def open_interest_by_day(versions: DataFrame) -> DataFrame:
    """Compute the position count, size by side and skew for each day and asset with open positions.

    Each interval is added to a running total on its first day and subtracted after its last, so it produces at most
    two delta rows regardless of its length.
    """
    deltas = (
        _build_open_intervals(versions)
        .selectExpr(
            "asset", "size", "stack(2, day, true, replaced_on, false) AS (day, begins)"
        )
        .filter("day IS NOT NULL")
        .groupBy("asset", "day")
        .agg(
            expr("sum(if(begins, 1, -1))").alias("open_positions"),
            *sum_by_sign("if(begins, size, 0)", "long_added", "short_added"),
            *sum_by_sign("if(begins, 0, size)", "long_removed", "short_removed"),
        )
    )
    asset_window = Window.partitionBy("asset").orderBy("day")
    last_day = versions.agg(F.max("ts").alias("ts")).select(utc_day("ts")).scalar()
    running_totals = deltas.select(
        sequence("day", coalesce(lead("day").over(asset_window) - 1, last_day)).alias(
            "days"
        ),
        "asset",
        F.sum("open_positions").over(asset_window).alias("open_positions"),
        *(
            F.sum(net(f"{side}_added", less=[f"{side}_removed"]))
            .over(asset_window)
            .alias(f"{side}_size")
            for side in ("long", "short")
        ),
    )
    return (
        running_totals.filter("open_positions > 0")
        .withColumn("skew", net("long_size", less=["short_size"]))
        .selectExpr("explode(days) AS day", "* EXCEPT (days)")
    )


def open_interest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day long and short open interest and skew for each market."""
    return open_interest_by_day(
        POSITION_VERSIONS.scan(spark, data_dir, "ts", "is_open", "asset", "size")
    )
