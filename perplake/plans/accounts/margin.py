"""Margin snapshots and deposit and withdrawal flows per trader."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from perplake.functions.amounts import net, sum_by_sign, totals
from perplake.functions.periods import month_start
from perplake.operators.joins import resolve_owner
from perplake.operators.versions import snapshots_at
from perplake.sources.feeds import ACCOUNT_OWNERS, MARGIN_VERSIONS, TRANSFERS

MARGIN_MEASURES = ("margin", "deposits", "withdrawals")
# Snapshot blocks used by the leaderboards, quests, debt history and risk report.
MILESTONE_BLOCKS = (7_289_191, 11_236_395, 23_987_945, 72_000_000, 96_833_946)


def margin_at_blocks(versions: DataFrame, blocks: Sequence[int]) -> DataFrame:
    """Return the market count, margin totals and last changed block per `snapshot_block` and account."""
    return (
        snapshots_at(versions, blocks)
        .filter("account IS NOT NULL")
        .groupBy("snapshot_block", "account")
        .agg(
            count("*").alias("markets"),
            *totals(*MARGIN_MEASURES),
            F.max("block").alias("last_change_block"),
        )
    )


def margin_snapshots(
    spark: SparkSession, data_dir: str, blocks: Sequence[int] = MILESTONE_BLOCKS
) -> DataFrame:
    """Return each account's margin, deposits and withdrawals across all markets as of each block."""
    return margin_at_blocks(
        MARGIN_VERSIONS.scan(spark, data_dir, "account", *MARGIN_MEASURES), blocks
    )


def monthly_owner_flows(transfers: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the account count, deposits, withdrawals and cumulative net flow per trader and month.

    Transfers are pre-aggregated by account and month before the owner lookup to avoid skew on the join key.
    """
    monthly_account_flows = (
        transfers.dropna(subset=["account", "size"])
        .groupBy(col("account").alias("trader"), month_start("ts").alias("month_start"))
        .agg(*sum_by_sign("size", "deposits", "withdrawals"))
    )
    cumulative_window = Window.partitionBy("trader").orderBy("month_start")
    return (
        resolve_owner(monthly_account_flows, owners, "trader")
        .groupBy("trader", "month_start")
        .agg(count("*").alias("holders"), *totals("deposits", "withdrawals"))
        .withColumn(
            "cumulative_net",
            F.sum(net("deposits", less=["withdrawals"])).over(cumulative_window),
        )
    )


def owner_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's monthly deposits, withdrawals and cumulative net flow across all their proxies."""
    transfers = TRANSFERS.read(spark, data_dir, "account", "ts", "size")
    return monthly_owner_flows(transfers, ACCOUNT_OWNERS.read(spark, data_dir))
