"""The market debt table: what each market owes its traders, sampled at a fixed block interval.

A block that yields no rows is added to a retry list, and every later run retries it. The list is committed atomically
with the table's rows, so an interrupted run leaves both unchanged.
"""

import logging
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from perplake.operators.joins import union_by_name
from perplake.operators.probing import Probe
from perplake.session import run_concurrently
from perplake.sinks.reports import write_csv
from perplake.sinks.stored_table import StoredTable, create_empty_df
from perplake.sources.chain import get_head_block, get_market_states
from perplake.sources.feeds import CHAIN_BLOCKS
from perplake.workspace import materialize, resolve_run_folder

logger = logging.getLogger(__name__)

# The first block of debt history, and the sampling intervals (in blocks) for backfills and refreshes.
FIRST_DEBT_BLOCK = 72_000_000
BACKFILL_STEP = 100_000
REFRESH_STEP = 25_000

DEBT_TABLE = "market_debt"
DEBT_COLUMNS = ("id", "block", "ts", "asset", "market_debt")
FAILURE_REPORT = "market_debt_failed_blocks"
FAILURE_SCHEMA = "block bigint, reason string, first_run int, last_run int"


@dataclass(frozen=True)
class DebtRunReport:
    """The run number and the counts of blocks that were stored, were skipped as already stored, or failed."""

    run: int
    stored: int
    skipped: int
    failed: int


def open_market_debt(spark: SparkSession, warehouse: str) -> StoredTable:
    """Open the table: one row per sampled block and asset, with the first and last run that attempted the block."""
    debt_schema = (
        "id string, block bigint, ts bigint, asset string, market_debt decimal(38,18)"
    )
    schema = f"{debt_schema}, written_by string, first_run int, last_run int"
    return StoredTable(spark, f"{warehouse}/{DEBT_TABLE}", schema, cluster_by="block")


def failed_blocks(table: StoredTable) -> DataFrame:
    """Return the blocks that the next run will retry. The `reason` is `absent`, `call failed` or `no markets`."""
    if folder := table.version.notes.get("failed_blocks"):
        return table.spark.read.schema(FAILURE_SCHEMA).parquet(f"{table.path}/{folder}")
    return create_empty_df(table.spark, FAILURE_SCHEMA)


def _sampling_range(blocks: DataFrame, start: int, step: int, end: int | None) -> range:
    if step < 1:
        raise ValueError("step must be positive")
    if end is None:
        end = get_head_block(blocks) or start
    return range(start, start + max((end - start) // step, 0) * step, step)


def _range_to_df(spark: SparkSession, block_range: range) -> DataFrame:
    return spark.range(block_range.start, block_range.stop, block_range.step).toDF(
        "block"
    )


def select_sample_blocks(
    blocks: DataFrame, start: int, step: int, end: int | None = None
) -> DataFrame:
    """Return the raw blocks that begin a full `step` interval between `start` and `end` (default: the head block)."""
    block_range = _sampling_range(blocks, start, step, end)
    blocks_in_range = blocks.filter(col("block").between(start, block_range.stop - 1))
    return blocks_in_range.join(
        _range_to_df(blocks.sparkSession, block_range), "block", "left_semi"
    )


def _compute_block_debt(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the debt rows of each candidate block, or a single row with the failure `reason` if it has none."""
    matched_blocks = Probe.of(candidates, ["block"], "block").matches(blocks, "block")
    call_status = matched_blocks.select(
        "block", col("markets").isNotNull().alias("answered")
    )
    debts = call_status.join(
        get_market_states(matched_blocks, "market_debt"), "block", "left"
    )
    reason = (
        when(col("answered"), "no markets")
        .when(~col("answered"), "call failed")
        .otherwise("absent")
    )
    return candidates.join(debts, "block", "left").withColumn(
        "reason", when(isnull("asset"), reason)
    )


def sample_market_debt(
    blocks: DataFrame,
    warehouse: str,
    start: int | None = None,
    end: int | None = None,
    step: int = REFRESH_STEP,
    *,
    backfill: bool = False,
) -> DebtRunReport:
    """Sample debt from the raw `blocks` at each sample block not yet stored, and retry previously failed blocks.

    Sampling runs from `start` (default: the highest stored block) to `end` (default: the head block). Stored rows never
    change, unless a `backfill` overwrites the table and its retry list. Blocks whose market call failed are also
    written to a CSV report so that they can be refetched.
    """
    spark = blocks.sparkSession
    table = open_market_debt(blocks.sparkSession, warehouse)
    if start is None:
        start = (
            FIRST_DEBT_BLOCK if table.high_water_mark is None else table.high_water_mark
        )
    grid = _sampling_range(blocks, start, step, end)
    run = 1 if backfill else table.version.notes.get("run", 0) + 1
    candidates = _range_to_df(spark, grid).withColumns(
        {"first_run": lit(run), "on_grid": lit(True)}
    )
    if not backfill:
        new_blocks = candidates.join(
            table.read(covering=(start, grid.stop - 1)), "block", "left_anti"
        )
        grouped = union_by_name([new_blocks, failed_blocks(table)]).groupBy("block")
        candidates = materialize(
            grouped.agg(
                F.min("first_run").alias("first_run"), F.max("on_grid").alias("on_grid")
            )
        )
    attempts = materialize(
        _compute_block_debt(blocks, candidates).withColumn("last_run", lit(run))
    )

    predicates = (
        "reason IS NULL",
        "on_grid",
        "reason IS NOT NULL",
        "reason = 'call failed'",
    )
    counts = attempts.selectExpr(
        *(
            f"count(DISTINCT block) FILTER (WHERE {predicate})"
            for predicate in predicates
        )
    )
    failures = attempts.filter("reason IS NOT NULL").select(
        "block", "reason", "first_run", "last_run"
    )
    failed_calls = failures.filter("reason = 'call failed'").select("block")
    folder = f"failed-{run}-{uuid4().hex}"
    actions = {
        "counts": counts.first,
        "list": partial(failures.write.parquet, f"{table.path}/{folder}"),
        "report": partial(write_csv, failed_calls, f"{warehouse}/{FAILURE_REPORT}"),
    }
    num_stored, num_on_grid, num_failed, num_failed_calls = run_concurrently(
        spark, actions
    )["counts"]
    report = DebtRunReport(run, num_stored, len(grid) - num_on_grid, num_failed)

    extra_cols = {
        "id": concat_ws("-", "block", "asset"),
        "written_by": lit("backfill" if backfill else "refresh"),
    }
    table.note({**asdict(report), "failed_blocks": folder})
    (table.replace if backfill else table.append)(
        attempts.filter("reason IS NULL").withColumns(extra_cols)
    )
    logger.info(
        "%s: run %d stored %d blocks, skipped %d and failed at %d",
        DEBT_TABLE,
        *asdict(report).values(),
    )
    if num_failed_calls:
        logger.warning(
            "the market call failed at %d sampled blocks, which %s lists",
            num_failed_calls,
            FAILURE_REPORT,
        )
    return report


def market_debt_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    start: int = FIRST_DEBT_BLOCK,
    end: int | None = None,
    step: int = BACKFILL_STEP,
) -> DataFrame:
    """Overwrite the market debt table with samples from `start` to `end` (default: the head block) and return it."""
    warehouse = resolve_run_folder(spark, "warehouse", warehouse)
    sample_market_debt(
        CHAIN_BLOCKS.raw(spark, data_dir), warehouse, start, end, step, backfill=True
    )
    return open_market_debt(spark, warehouse).read().select(*DEBT_COLUMNS)


def extend_market_debt(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    step: int = REFRESH_STEP,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Append samples to the market debt table, retry previously failed blocks, and return the table.

    By default this resumes from the last stored block and runs to the head block. Pass `start` and `end` to fill a gap
    or to sample a range at a finer interval. Stored blocks are left unchanged.
    """
    sample_market_debt(CHAIN_BLOCKS.raw(spark, data_dir), warehouse, start, end, step)
    return open_market_debt(spark, warehouse).read().select(*DEBT_COLUMNS, "written_by")


def debt_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return stored rows and failed blocks, labeled by `status`, with the first and last run that attempted each."""
    table = open_market_debt(spark, warehouse)
    dfs_by_status = {"stored": table.read(), "failed": failed_blocks(table)}
    coverage = union_by_name(
        df.withColumn("status", lit(status)) for status, df in dfs_by_status.items()
    )
    return coverage.select(
        "block", "asset", "status", "ts", "market_debt", "first_run", "last_run"
    )
