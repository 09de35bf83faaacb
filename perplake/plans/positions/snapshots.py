"""Point-in-time snapshots of open positions and their mark-to-market values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from perplake.functions.amounts import total
from perplake.operators.versions import snapshot_at, snapshots_at_block_table
from perplake.sources.chain import read_position_details
from perplake.sources.feeds import POSITION_DETAILS, POSITION_VERSIONS

RISK_REPORT_BLOCK = 96_833_946
MARK_COLUMNS = ("profit_loss", "accrued_funding")


def open_positions_at_block(
    spark: SparkSession, data_dir: str, block: int = RISK_REPORT_BLOCK
) -> DataFrame:
    """Return the positions open at `block`, using the latest version of each as of that block."""
    output_cols = (
        "account",
        "abstract_account",
        "account_type",
        "market",
        "asset",
        "size",
        "margin",
        "last_price",
    )
    snapshot = snapshot_at(
        POSITION_VERSIONS.scan(spark, data_dir, "is_open", *output_cols), block
    )
    return snapshot.filter("is_open").selectExpr(
        "id", "block AS version_block", *output_cols
    )


def attach_marks(holdings: DataFrame, details: DataFrame, holder_col: str) -> DataFrame:
    """Left join the contract's `profit_loss` and `accrued_funding` on `snapshot_block`, `market` and `holder_col`."""
    marks = details.selectExpr(
        "block AS snapshot_block", "market", f"account AS {holder_col}", *MARK_COLUMNS
    )
    return holdings.join(marks, ["snapshot_block", "market", holder_col], "left")


def aggregate_marks_by_owner(snapshots: DataFrame, details: DataFrame) -> DataFrame:
    """Count distinct open holdings (market and holder pairs) and sum their marks per block and owner."""
    holding_keys = ["account", "abstract_account", "market"]
    holdings = (
        snapshots.filter("is_open")
        .dropna(subset=holding_keys)
        .select("snapshot_block", *holding_keys)
        .distinct()
    )
    return (
        attach_marks(holdings, details, "abstract_account")
        .groupBy(col("snapshot_block").alias("block"), "account")
        .agg(
            count("*").alias("holdings"),
            count_if(col("profit_loss").isNull()).alias("unmarked"),
            total("profit_loss").alias("upnl"),
            total("accrued_funding").alias("funding"),
        )
    )


def mark_open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrealised PnL, accrued funding and the number of unmarked holdings per owner at each block with marks."""
    versions = POSITION_VERSIONS.scan(
        spark, data_dir, "is_open", "account", "abstract_account", "market"
    )
    snapshots = snapshots_at_block_table(
        versions, POSITION_DETAILS.raw(spark, data_dir)
    )
    return aggregate_marks_by_owner(
        snapshots, read_position_details(spark, data_dir, *MARK_COLUMNS)
    )
