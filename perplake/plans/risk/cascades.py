"""Detection of liquidation cascades: closely spaced liquidations in a single market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from perplake.functions.amounts import total
from perplake.functions.periods import HOUR, floor_to
from perplake.functions.trading import notional
from perplake.operators.sessions import aggregate_activity_spans, with_session_start
from perplake.sources.feeds import TRADES
from perplake.workspace import materialize


def find_cascades(trades: DataFrame, gap_seconds: int) -> DataFrame:
    """Return one row per cascade: a sequence of liquidations in a market that are at most `gap_seconds` apart.

    Time buckets are sessionized and then joined back to the trades, so a long cascade is still aggregated in parallel.
    """
    liquidations = materialize(
        trades.filter("order_type = 'Liquidation' AND asset IS NOT NULL")
    )
    time_buckets = with_session_start(
        aggregate_activity_spans(liquidations, ["asset"], gap_seconds),
        ["asset"],
        gap_seconds,
    )
    sort_key = struct("ts", "id", "price")
    return (
        liquidations.withColumn("slot", floor_to("ts", gap_seconds))
        .join(
            time_buckets.selectExpr("asset", "slot", "session_start AS start_ts"),
            ["asset", "slot"],
            "left",
        )
        .groupBy("asset", "start_ts")
        .agg(
            F.max("ts").alias("end_ts"),
            count("*").alias("liquidations"),
            count_distinct("account").alias("accounts"),
            F.min(sort_key)["price"].alias("first_price"),
            F.max(sort_key)["price"].alias("last_price"),
            total(notional()).alias("volume"),
        )
    )


def liquidation_cascades(
    spark: SparkSession, data_dir: str, gap_seconds: int = HOUR
) -> DataFrame:
    """Return each liquidation cascade with its time range, affected account count, first and last price, and volume."""
    trades = TRADES.read(
        spark, data_dir, "order_type", "asset", "ts", "account", "price", "size"
    )
    return find_cascades(trades, gap_seconds)
