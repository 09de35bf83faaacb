"""Approximate distinct trader counts using sketches, which, unlike counts, can be merged across days and markets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    elt,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from perplake.functions.periods import DAY, floor_to, month_start
from perplake.sinks.stored_table import StoredTable
from perplake.sources.feeds import TRADES
from perplake.workspace import resolve_run_folder

# 2^14 HLL registers or Theta sketch entries give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_daily_traders(trades: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct traders for each day (`ts`) using HyperLogLog sketches."""
    cumulative_window = Window.orderBy("ts")
    daily_estimates = (
        trades.filter("account IS NOT NULL")
        .groupBy(floor_to("ts", DAY).alias("ts"))
        .agg(hll_sketch_agg("account", SKETCH_BITS).alias("traders"))
        .select(
            "ts",
            hll_sketch_estimate("traders").alias("unique_traders"),
            hll_sketch_estimate(hll_union_agg("traders").over(cumulative_window)).alias(
                "cumulative_traders"
            ),
        )
    )
    # Keep the cumulative count monotonic: a sketch switches estimators as it fills, which can lower its estimate.
    return daily_estimates.withColumn(
        "cumulative_traders", F.max("cumulative_traders").over(cumulative_window)
    )


def approx_daily_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct traders, shuffling one sketch per task and day instead of accounts."""
    return estimate_daily_traders(TRADES.scan(spark, data_dir, "account", "ts"))


def build_daily_trader_sketches(trades: DataFrame) -> DataFrame:
    """Return the trade count (`trades`) and an HLL sketch of accounts (`traders`) per day (`ts`) and asset."""
    return (
        trades.dropna(subset=["account", "asset"])
        .groupBy(floor_to("ts", DAY).alias("ts"), "asset")
        .agg(
            count("*").alias("trades"),
            hll_sketch_agg("account", SKETCH_BITS).alias("traders"),
        )
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Aggregate trade counts and estimated traders at four levels: month and asset, month, asset, and grand total."""
    level = elt(
        grouping_id().cast("int") + 1,
        *map(lit, ("month_asset", "month", "asset", "all")),
    )
    return (
        daily_sketches.groupBy(month_start("ts").alias("month_start"), "asset")
        .agg(F.sum("trades").alias("trades"), hll_union_agg("traders").alias("traders"))
        .cube("month_start", "asset")
        .agg(
            level.alias("level"),
            F.sum("trades").alias("trades"),
            hll_union_agg("traders").alias("traders"),
        )
        .select(
            "level",
            "month_start",
            "asset",
            "trades",
            hll_sketch_estimate("traders").alias("traders"),
        )
    )


def approx_trader_rollup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write daily per-market trader sketches to `trader_sketches` and compute every rollup level from that table."""
    path = f"{resolve_run_folder(spark, 'warehouse', warehouse)}/trader_sketches"
    table = StoredTable(
        spark,
        path,
        "ts bigint, asset string, trades bigint, traders binary",
        ("ts", "asset"),
        "ts",
    )
    table.replace(
        build_daily_trader_sketches(
            TRADES.read(spark, data_dir, "account", "asset", "ts")
        )
    )
    return roll_up_sketches(table.read())


def estimate_market_overlap(trades: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of traders for each pair of assets.

    Each market is aggregated to one Theta sketch and joined to those that sort after it, avoiding a self-join on
    account.
    """
    asset_window = Window.orderBy("asset")
    market_sketches = (
        trades.dropna(subset=["account", "asset"])
        .groupBy("asset")
        .agg(theta_sketch_agg("account", SKETCH_BITS).alias("traders"))
        .withColumn("place", row_number().over(asset_window))
    )
    right_sketches = market_sketches.filter("place > 1").selectExpr(
        "asset AS asset_b", "traders AS b", "explode(sequence(1, place - 1)) AS place"
    )
    union = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    overlap = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        market_sketches.toDF("asset_a", "a", "place")
        .join(right_sketches, "place")
        .select(
            "asset_a",
            "asset_b",
            union.alias("either_traders"),
            least(overlap, union).alias("shared_traders"),
        )
    )


def approx_market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each pair of markets, how many accounts trade in either and how many trade in both."""
    return estimate_market_overlap(TRADES.scan(spark, data_dir, "account", "asset"))
