"""Approximate trade size percentiles and heavy-hitter accounts, using bounded-memory sketches."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from perplake.functions.periods import month_start
from perplake.functions.trading import NOTIONAL_INPUTS, notional
from perplake.sources.feeds import TRADES

PERCENTILES = (50, 90, 99)
# The rank error of an estimated percentile is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2_000


def estimate_size_percentiles(trades: DataFrame) -> DataFrame:
    """Return the trade count, approximate notional `PERCENTILES` and maximum notional per asset and month."""
    return (
        trades.dropna(subset=["asset", "size", "price"])
        .groupBy("asset", month_start("ts").alias("month_start"))
        .agg(
            count("*").alias("trades"),
            percentile_approx(
                notional(), [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
            ).alias("estimates"),
            F.max(notional()).alias("largest"),
        )
        .selectExpr(
            "asset",
            "month_start",
            "trades",
            *(
                f"estimates[{index}] AS p{percentile}"
                for index, percentile in enumerate(PERCENTILES)
            ),
            "largest",
        )
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum of trade notional per market and month."""
    return estimate_size_percentiles(
        TRADES.read(spark, data_dir, "asset", "ts", **NOTIONAL_INPUTS)
    )


def find_heavy_traders(trades: DataFrame, share: float) -> DataFrame:
    """Return every account with at least `share` of a market's trades, and none with less than `share / 2`.

    The frequent-items sketch has an error below `share / 7`, so a threshold of `0.75 * share` meets both guarantees.
    """
    threshold = 0.75 * share
    top_accounts = expr(f"approx_top_k(account, {ceil(2 / share)}, {ceil(20 / share)})")
    return (
        trades.dropna(subset=["account", "asset"])
        .groupBy("asset")
        .agg(count("*").alias("asset_trades"), top_accounts.alias("leaders"))
        .selectExpr(
            "asset", "asset_trades", "inline(leaders) AS (account, estimated_trades)"
        )
        .filter(col("estimated_trades") >= threshold * col("asset_trades"))
        .select("asset", "account", "asset_trades", "estimated_trades")
    )


def approx_heavy_traders(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find each market's heavy hitters by trade count without computing exact per-account counts."""
    return find_heavy_traders(TRADES.read(spark, data_dir, "account", "asset"), share)
