"""Profit and loss (PnL) per market for traders and their counterparty, the stakers.

Trader PnL is the market's debt to traders, minus their net margin transfers and the fees they paid.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, expr, lit, timestamp_seconds

from perplake.functions.amounts import negate_amount, net, totals
from perplake.ingest.market_debt import (
    FIRST_DEBT_BLOCK,
    REFRESH_STEP,
    select_sample_blocks,
)
from perplake.operators.joins import union_by_name
from perplake.operators.running import as_of_join
from perplake.sinks.reports import write_csv
from perplake.sources.chain import get_latest_market_states, get_market_states
from perplake.sources.feeds import CHAIN_BLOCKS, TRADES, TRANSFERS
from perplake.workspace import materialize, resolve_run_folder

FLOW_COLUMNS = ("net_transfers", "fees_paid")


def traders_pnl() -> Column:
    return net("market_debt", less=FLOW_COLUMNS)


def union_market_flows(transfers: DataFrame, trades: DataFrame) -> DataFrame:
    """Union transfers and trades, with the amounts to subtract from a market's debt."""
    return union_by_name(
        [
            transfers.selectExpr(
                "* EXCEPT (size)", "size AS net_transfers", "false AS is_trade"
            ),
            trades.selectExpr("*", "true AS is_trade"),
        ]
    )


def current_market_pnl(
    debts: DataFrame, transfers: DataFrame, trades: DataFrame
) -> DataFrame:
    """Compute PnL per market, both unrounded and rounded to cents, plus the total across markets.

    Only markets with a debt record, at least one transfer and at least one trade are included.
    """
    flows = (
        union_market_flows(
            transfers.select("asset", "size"), trades.select("asset", "fees_paid")
        )
        .groupBy("asset")
        .agg(
            *totals(*FLOW_COLUMNS),
            expr("any(is_trade) AND any(NOT is_trade) AS has_both"),
        )
    )
    markets = debts.join(flows.filter("has_both"), "asset").select(
        "asset", "market_debt", *FLOW_COLUMNS
    )
    return markets.withColumn("net_pnl", traders_pnl()).select(
        "*",
        bround("net_pnl", 2).cast("decimal(38,2)").alias("net_pnl_clean"),
        coalesce(F.sum("net_pnl").over(Window.partitionBy()), lit(0)).alias(
            "total_net_pnl"
        ),
    )


def market_pnl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return trader PnL per market as of the latest market summary, and write it to `market_pnl` as CSV."""
    debts = get_latest_market_states(CHAIN_BLOCKS.raw(spark, data_dir), "market_debt")
    transfers = TRANSFERS.read(spark, data_dir, "asset", "size")
    report = materialize(
        current_market_pnl(
            debts, transfers, TRADES.read(spark, data_dir, "asset", "fees_paid")
        )
    )
    write_csv(
        report, f"{resolve_run_folder(spark, 'market-pnl', output_dir)}/market_pnl"
    )
    return report


def market_pnl_at_samples(
    debts: DataFrame, transfers: DataFrame, trades: DataFrame
) -> DataFrame:
    """Compute PnL at each debt sample, using the transfers and fees up to and including its timestamp."""
    flows = union_market_flows(
        transfers.select("asset", "ts", "size"),
        trades.select("asset", "ts", "fees_paid"),
    )
    flows_by_second = flows.groupBy("asset", "ts").agg(*totals(*FLOW_COLUMNS))
    samples = as_of_join(debts, flows_by_second, ["asset"], sums=FLOW_COLUMNS).select(
        "block",
        "asset",
        "ts",
        timestamp_seconds("ts").alias("sampled_at"),
        "market_debt",
        *(coalesce(flow_col, lit(0)).alias(flow_col) for flow_col in FLOW_COLUMNS),
    )
    return samples.withColumn("net_pnl", traders_pnl()).withColumn(
        "staker_pnl", negate_amount("net_pnl")
    )


def market_pnl_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: int = FIRST_DEBT_BLOCK,
    step: int = REFRESH_STEP,
) -> DataFrame:
    """Return trader and staker PnL per market over time.

    Also writes the result to `market_pnl_trend` as CSV, sorted by asset and time.
    """
    debts = get_market_states(
        select_sample_blocks(CHAIN_BLOCKS.raw(spark, data_dir), start, step),
        "market_debt",
    )
    transfers = TRANSFERS.read(spark, data_dir, "asset", "ts", "size")
    trades = TRADES.read(spark, data_dir, "asset", "ts", "fees_paid")
    report = materialize(market_pnl_at_samples(debts, transfers, trades))
    write_csv(
        report.orderBy("asset", "ts", "block"),
        f"{resolve_run_folder(spark, 'market-pnl', output_dir)}/market_pnl_trend",
    )
    return report
