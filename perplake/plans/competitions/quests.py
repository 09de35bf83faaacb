"""Reward lists of accounts that have met a quest's volume threshold since it started."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit

from perplake.functions.amounts import AMOUNT_TYPE
from perplake.functions.decoding import normalize_address
from perplake.operators.joins import resolve_owner, union_by_name
from perplake.operators.versions import snapshot_diff
from perplake.plans.accounts.margin import MARGIN_MEASURES, margin_snapshots
from perplake.plans.competitions import scoring
from perplake.sinks.reports import write_csv
from perplake.sources.chain import get_head_block
from perplake.sources.feeds import ACCOUNT_OWNERS, CHAIN_BLOCKS
from perplake.sources.lists import LIST_ORDER, QUEST_LIST, read_list
from perplake.workspace import materialize, resolve_run_folder

logger = logging.getLogger(__name__)

# Quest rules: the start block and the minimum volume in dollars to qualify for the reward.
QUEST_START_BLOCK = 23_987_945
QUEST_MIN_VOLUME = 99


def _resolve_quest_blocks(
    spark: SparkSession, data_dir: str, start_block: int
) -> tuple[int, int]:
    head_block = get_head_block(CHAIN_BLOCKS.raw(spark, data_dir))
    return start_block, start_block if head_block is None else head_block


def quest_eligibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_block: int = QUEST_START_BLOCK,
    min_volume: int = QUEST_MIN_VOLUME,
) -> DataFrame:
    """Return the accounts that traded at least `min_volume` from `start_block` to the chain head, with their PnL.

    The list is also written to `quest` as CSV, sorted by descending return. A later quest can use it as `earlier_list`.
    """
    folder = resolve_run_folder(spark, "quest", output_dir)
    results = scoring.read_marked_results(
        spark, data_dir, _resolve_quest_blocks(spark, data_dir, start_block), folder
    )
    eligible = materialize(results.filter(col("volume") >= min_volume))
    sorted_df = eligible.orderBy(desc("pnl_pct"), "account")
    write_csv(
        sorted_df.withColumn("pnl_pct", col("pnl_pct").cast(AMOUNT_TYPE)),
        f"{folder}/quest",
    )
    return eligible


def compute_owner_results(
    stats: DataFrame, margins: DataFrame, owners: DataFrame, blocks: tuple[int, int]
) -> DataFrame:
    """Compute margin-only results between two blocks. Each snapshot includes only owners with both stats and margin."""
    standings = scoring.build_standings(stats, resolve_owner(margins, owners)).filter(
        "has_margin"
    )
    periods = snapshot_diff(
        standings, {1: blocks}, "account", (*scoring.COUNTER_COLUMNS, *MARGIN_MEASURES)
    )
    results = scoring.with_profit(
        scoring.with_margin_flows(scoring.with_activity(periods))
    )
    return results.select(
        "account",
        "volume",
        "cross_margin_volume",
        "trades",
        "liquidations",
        "pnl",
        "pnl_pct",
    )


def append_new_accounts(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append the candidates missing from `existing`, matching on normalized address.

    Existing rows are kept unchanged. The `source` column distinguishes them from new rows.
    """
    existing_accounts = existing.select(
        normalize_address("account").alias("listed")
    ).distinct()
    new_rows = candidates.join(
        existing_accounts, normalize_address("account") == col("listed"), "left_anti"
    )
    return union_by_name(
        [
            existing.withColumn("source", lit("earlier")),
            new_rows.withColumn("source", lit("new")),
        ]
    )


def cross_margin_quest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_block: int = QUEST_START_BLOCK,
    min_volume: int = QUEST_MIN_VOLUME,
    earlier_list: str | None = None,
) -> DataFrame:
    """Extend the existing reward list with owners who have since reached `min_volume` in cross-margin volume.

    The existing list is read from the CSV at the URI `earlier_list`, defaulting to the landed list. The combined list
    is also written to `cross_margin_quest`: existing rows in their original order, then new rows by descending return.
    """
    blocks = _resolve_quest_blocks(spark, data_dir, start_block)
    stats = scoring.read_stats_at(spark, data_dir, blocks)
    margins = margin_snapshots(spark, data_dir, blocks)
    results = compute_owner_results(
        stats, margins, ACCOUNT_OWNERS.read(spark, data_dir), blocks
    )
    existing = read_list(spark, data_dir, QUEST_LIST, earlier_list).filter(
        "account IS NOT NULL"
    )
    reward_list = materialize(
        append_new_accounts(
            existing, results.filter(col("cross_margin_volume") >= min_volume)
        )
    )

    existing_count, total_count = reward_list.agg(
        count_if(col("source") == "earlier"), count("*")
    ).first()
    logger.info("the reward list grew from %d to %d rows", existing_count, total_count)
    columns = ["account", "source", *results.columns[1:]]
    sorted_df = reward_list.orderBy("source", *LIST_ORDER, desc("pnl_pct"), "account")
    write_csv(
        sorted_df.select(*columns),
        f"{resolve_run_folder(spark, 'quest', output_dir)}/cross_margin_quest",
    )
    return reward_list.select(*columns)
