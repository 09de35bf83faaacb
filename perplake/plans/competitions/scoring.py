"""Scoring logic shared by all leaderboards and quests.

A trader's PnL over a period is their change in equity, minus deposits, plus withdrawals. Their return is PnL divided
by invested capital (opening equity plus deposits). Competitions differ in what counts as equity and in how accounts
are attributed to traders.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, expr, lit

from perplake.functions.amounts import net, totals
from perplake.functions.trading import floored_return, volume_tier
from perplake.operators.joins import union_by_name
from perplake.operators.ranking import with_dense_rank
from perplake.operators.versions import snapshot_diff, snapshots_at
from perplake.plans.accounts.margin import MARGIN_MEASURES
from perplake.plans.positions.snapshots import MARK_COLUMNS, attach_marks
from perplake.sinks.reports import write_csv, write_json_records
from perplake.sources.chain import read_position_details
from perplake.sources.feeds import MARGIN_VERSIONS, POSITION_VERSIONS, STAT_VERSIONS
from perplake.workspace import materialize

logger = logging.getLogger(__name__)

COUNTER_COLUMNS = (
    "total_volume",
    "cross_margin_volume",
    "total_trades",
    "liquidations",
)
RESULT_COLUMNS = ("volume", "trades", "liquidations", "pnl", "pnl_pct")


def read_stats_at(
    spark: SparkSession, data_dir: str, blocks: Sequence[int]
) -> DataFrame:
    """Read each owner's lifetime counters as of each block."""
    return snapshots_at(
        STAT_VERSIONS.scan(spark, data_dir, "account", *COUNTER_COLUMNS), blocks
    )


def read_margins_at(
    spark: SparkSession, data_dir: str, blocks: Sequence[int]
) -> DataFrame:
    """Read each account's margin measures per market as of each block."""
    return snapshots_at(
        MARGIN_VERSIONS.scan(spark, data_dir, "account", *MARGIN_MEASURES), blocks
    )


def read_marks_at(
    spark: SparkSession,
    data_dir: str,
    blocks: Sequence[int],
    folder: str,
    holder: str = "account",
    account_type: str | None = None,
) -> DataFrame:
    """Read the mark-to-market values of open positions per block, market and `holder` column (aliased to `account`).

    A missing mark counts as 0 and can change a ranking, so those positions are written to `unmarked_positions` under
    `folder`.
    """
    versions = POSITION_VERSIONS.scan(
        spark, data_dir, "is_open", "account_type", "market", holder
    )
    positions = snapshots_at(versions, blocks).filter(
        f"is_open AND {holder} IS NOT NULL"
    )
    if account_type:
        positions = positions.filter(col("account_type") == account_type)
    position_keys = positions.selectExpr(
        "snapshot_block", "market", f"{holder} AS account"
    ).distinct()
    details = read_position_details(spark, data_dir, *MARK_COLUMNS).filter(
        col("block").isin(*blocks)
    )
    marks = materialize(attach_marks(position_keys, details, "account"))
    unmarked = marks.filter("profit_loss IS NULL").select(*position_keys.columns)
    observation = Observation()
    write_csv(
        unmarked.observe(observation, count("*").alias("rows")),
        f"{folder}/unmarked_positions",
    )
    if unmarked_count := observation.get["rows"]:
        logger.warning("%d open positions have no mark", unmarked_count)
    return marks


def build_standings(stats: DataFrame, margins: DataFrame) -> DataFrame:
    """Sum counters and margin measures per `snapshot_block` and account, keeping only accounts with stats.

    `has_margin` indicates whether the account also has margin records.
    """
    return (
        union_by_name(
            [
                stats.withColumn("is_stats", lit(True)),
                margins.withColumn("is_stats", lit(False)),
            ]
        )
        .groupBy("snapshot_block", "account")
        .agg(
            *totals(*COUNTER_COLUMNS, *MARGIN_MEASURES),
            expr("any(is_stats) AS has_stats"),
            expr("any(NOT is_stats) AS has_margin"),
        )
        .filter("has_stats")
    )


def period_delta(measure: str) -> Column:
    return net(f"end_{measure}", less=[f"start_{measure}"])


def with_activity(periods: DataFrame) -> DataFrame:
    """Add the change in each lifetime counter over each period of a `snapshot_diff` result."""
    return periods.withColumns(
        {
            "volume": period_delta("total_volume"),
            "cross_margin_volume": period_delta("cross_margin_volume"),
            "trades": expr("end_total_trades - start_total_trades"),
            "liquidations": expr("end_liquidations - start_liquidations"),
        }
    )


def with_margin_flows(periods: DataFrame) -> DataFrame:
    """Add the amounts `deposited` to and `withdrawn` from markets in each period."""
    return periods.withColumns(
        {
            "deposited": period_delta("deposits"),
            "withdrawn": period_delta("withdrawals"),
        }
    )


def with_profit(
    periods: DataFrame, equity_cols: Sequence[str] = ("margin",)
) -> DataFrame:
    """Add `pnl` and `pnl_pct`, computed from `deposited`, `withdrawn` and the start and end values of `equity_cols`."""
    start_cols, end_cols = (
        [f"{prefix}_{measure}" for measure in equity_cols]
        for prefix in ("start", "end")
    )
    return (
        periods.withColumn("capital", net(*start_cols, "deposited"))
        .withColumn("pnl", net(*end_cols, "withdrawn", less=["capital"]))
        .withColumn("pnl_pct", floored_return(col("pnl"), col("capital")))
    )


def compute_marked_results(
    stats: DataFrame, margins: DataFrame, marks: DataFrame, blocks: tuple[int, int]
) -> DataFrame:
    """Compute each account's results between two blocks, with equity as margin plus open positions marked to market."""
    snapshots = union_by_name([build_standings(stats, margins), marks])
    periods = snapshot_diff(
        snapshots,
        {1: blocks},
        "account",
        (*COUNTER_COLUMNS, *MARGIN_MEASURES, *MARK_COLUMNS),
    )
    return with_profit(
        with_margin_flows(with_activity(periods)), ("margin", *MARK_COLUMNS)
    ).select("account", *RESULT_COLUMNS)


def read_marked_results(
    spark: SparkSession, data_dir: str, blocks: tuple[int, int], folder: str
) -> DataFrame:
    """Read the feeds and apply `compute_marked_results`, reporting missing marks under `folder`."""
    stats = read_stats_at(spark, data_dir, blocks)
    margins = read_margins_at(spark, data_dir, blocks)
    return compute_marked_results(
        stats, margins, read_marks_at(spark, data_dir, blocks, folder), blocks
    )


def rank_in_tiers(results: DataFrame, *partition_cols: str) -> DataFrame:
    """Assign each account a volume `tier` and a dense `rank` by return, partitioned by `partition_cols` and tier."""
    tiered = materialize(
        results.select(
            *partition_cols,
            "account",
            volume_tier("volume").alias("tier"),
            *RESULT_COLUMNS,
        )
    )
    return with_dense_rank(tiered, [*partition_cols, "tier"], "pnl_pct").select(
        *partition_cols, "account", "tier", "rank", *RESULT_COLUMNS
    )


def write_leaderboard(leaderboard: DataFrame, uri: str) -> None:
    """Write the leaderboard as JSON records in display order: descending tier name, then descending return."""
    write_json_records(
        leaderboard.orderBy(desc("tier"), desc("pnl_pct"), "account"), uri
    )
