"""Backtest of alerts based on the contracts' estimated liquidation prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, posexplode, when

from perplake.functions.amounts import net, percent_of
from perplake.operators.crossings import with_first_crossing
from perplake.operators.joins import adaptive_lookup_join
from perplake.operators.running import as_of_join
from perplake.sources.chain import read_position_details
from perplake.sources.feeds import CHAIN_BLOCKS, TRADES
from perplake.workspace import materialize

MARK_KEY = ("block", "market", "account")
ALERT_PERCENT = 5


def _with_next_trade(snapshots: DataFrame, trades: DataFrame) -> DataFrame:
    """Add `next_ts` and `liquidated` from the account's first trade in the market after the snapshot's `ts`."""
    # The as-of join only matches backward, so negate the timestamps to match forward.
    trades_by_second = trades.groupBy(
        "market_key", col("abstract_account").alias("account"), (-col("ts")).alias("ts")
    )
    first_trade = expr(
        "min_by(struct(ts AS next_ts, order_type <=> 'Liquidation' AS liquidated), id) AS next"
    )
    timeline = trades_by_second.agg(first_trade).dropna(
        subset=["market_key", "account"]
    )
    reversed_ts = expr("-1 - ts")
    joined = as_of_join(
        snapshots.withColumn("ts", reversed_ts),
        timeline,
        ["market_key", "account"],
        latest=["next"],
    )
    return (
        joined.withColumn("ts", reversed_ts)
        .select(*snapshots.columns, "next.*")
        .fillna({"liquidated": False})
    )


def backtest_alerts(
    snapshots: DataFrame, trades: DataFrame, alert_percent: int = ALERT_PERCENT
) -> DataFrame:
    """Find each position snapshot's first alert and breach times, up to and including the account's next trade."""
    monitored = _with_next_trade(snapshots, trades).withColumns(
        {
            "falling": col("size") > 0,
            "cushion": percent_of("liquidation_price", alert_percent),
        }
    )
    long_alert_price = when(col("falling"), net("liquidation_price", "cushion"))
    levels = array(
        long_alert_price.otherwise(net("liquidation_price", less=["cushion"])),
        "liquidation_price",
    )
    outcome_columns = ("ts", "next_ts", "liquidated")
    thresholds = monitored.select(
        *MARK_KEY,
        *outcome_columns,
        "market_key",
        "falling",
        posexplode(levels).alias("stage", "level"),
    )
    crossings = with_first_crossing(thresholds, trades, "market_key", "price")
    in_window_sql = "coalesce(crossed_ts <= next_ts, true)"
    crossing_aggs = (
        expr(
            f"min(crossed_ts) FILTER (WHERE stage = {stage} AND {in_window_sql}) AS {name}"
        )
        for stage, name in enumerate(("alert_ts", "breach_ts"))
    )
    report = (
        crossings.groupBy(*MARK_KEY, *outcome_columns)
        .agg(*crossing_aggs)
        .withColumnRenamed("ts", "marked_ts")
    )
    return report.withColumn(
        "lead_seconds", expr("if(liquidated, next_ts - alert_ts, NULL)")
    )


def liquidation_alert_backtest(
    spark: SparkSession, data_dir: str, alert_percent: int = ALERT_PERCENT
) -> DataFrame:
    """Compute the lead time that an alert near the estimated liquidation price would give for each position snapshot.

    The alert fires at the first trade price within `alert_percent` of the estimate. A snapshot is monitored until the
    account's next trade, since that changes the position. `lead_seconds` is set only if that trade was a liquidation.
    """
    details = read_position_details(
        spark, data_dir, "market_key", "size", "liquidation_price"
    )
    valid_positions = details.filter(
        "market_key IS NOT NULL AND size != 0 AND liquidation_price > 0"
    )
    snapshots = adaptive_lookup_join(
        valid_positions,
        CHAIN_BLOCKS.raw(spark, data_dir).select("block", "ts"),
        ["block"],
        spread_by=MARK_KEY,
    )
    trades = TRADES.scan(
        spark, data_dir, "market_key", "abstract_account", "ts", "order_type", "price"
    )
    return backtest_alerts(
        materialize(snapshots.dropna(subset="ts")), materialize(trades), alert_percent
    )
