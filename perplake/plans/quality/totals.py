"""Reconciliation of the indexer's aggregates, which published metrics depend on, against the underlying events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from perplake.functions.amounts import net, safe_divide, sum_by_sign, totals
from perplake.functions.periods import DAY, utc_day
from perplake.functions.trading import NOTIONAL_INPUTS, notional
from perplake.operators.joins import union_by_name
from perplake.sources.feeds import AGGREGATE_STATS, MARGIN_VERSIONS, TRADES, TRANSFERS


def compare_daily_totals(daily_totals: DataFrame, trades: DataFrame) -> DataFrame:
    """Return reported and observed trade counts and volume, plus volume coverage, per day in either input."""
    reported = daily_totals.selectExpr(
        "ts", "trades AS reported_trades", "double(volume) AS reported_volume"
    )
    observed = trades.select(
        "ts", lit(1).alias("observed_trades"), notional().alias("observed_volume")
    )
    return (
        union_by_name([reported, observed])
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            *totals(
                "reported_trades",
                "observed_trades",
                "reported_volume",
                "observed_volume",
            )
        )
        .withColumn(
            "volume_coverage", safe_divide("observed_volume", "reported_volume")
        )
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published daily totals with totals computed from the trade feed."""
    aggregate_stats = AGGREGATE_STATS.read(
        spark, data_dir, "feed", "period", "asset", "ts", "trades", "volume"
    )
    all_market_totals = aggregate_stats.filter(
        f"feed = 'v2' AND period = {DAY} AND asset = ''"
    )
    return compare_daily_totals(
        all_market_totals, TRADES.read(spark, data_dir, "ts", **NOTIONAL_INPUTS)
    )


def compare_margin_flows(margins: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return account and market pairs whose current deposit or withdrawal counter differs from their transfer sum."""
    group_keys = ["account", "market"]
    return (
        union_by_name([margins, transfers])
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            *totals("deposits", "withdrawals"),
            *sum_by_sign("size", "moved_in", "moved_out"),
        )
        .filter("deposits != moved_in OR withdrawals != moved_out")
        .select(
            *group_keys,
            net("deposits", less=["moved_in"]).alias("deposits_diff"),
            net("withdrawals", less=["moved_out"]).alias("withdrawals_diff"),
        )
    )


def reconcile_margin_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin counters minus transfer totals where they differ. Leaderboard PnL is net of these counters."""
    margins = MARGIN_VERSIONS.read(
        spark, data_dir, "account", "market", "deposits", "withdrawals"
    )
    return compare_margin_flows(
        margins, TRANSFERS.read(spark, data_dir, "account", "market", "size")
    )
