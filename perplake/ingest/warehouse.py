"""Warehouse-wide sync jobs, and access to the stored tables for reports and SQL."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from perplake.functions.amounts import total
from perplake.functions.decoding import decode_columns, verbatim
from perplake.ingest.entities import ENTITIES, Entity, load_entity_configs, find_entity
from perplake.ingest.market_debt import (
    DEBT_TABLE,
    FAILURE_REPORT,
    extend_market_debt,
    failed_blocks,
    open_market_debt,
)
from perplake.ingest.sync import sync_entity
from perplake.operators.joins import union_by_name
from perplake.session import run_concurrently, clone_session
from perplake.sinks.stored_table import StoredTable, get_latest_version
from perplake.sources.stored import register_source_override
from perplake.workspace import resolve_run_folder

logger = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a requested table does not exist in the warehouse."""


def _report(
    spark: SparkSession, jobs: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    summaries = run_concurrently(spark, jobs)
    return union_by_name(
        summary.select(lit(table).alias("table_name"), "*")
        for table, summary in summaries.items()
    )


def _last_ts(stored: DataFrame) -> Column:
    return (F.max("ts") if "ts" in stored.columns else lit(None).cast("bigint")).alias(
        "last_ts"
    )


def backfill_all_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Overwrite every entity table from its full feed, and report the rows read and stored per table.

    Each table commits independently once it is complete, so an interrupted backfill can simply be rerun.
    """
    warehouse = resolve_run_folder(spark, "warehouse", warehouse)

    def backfill(entity: Entity) -> DataFrame:
        raw = entity.source.raw(spark, data_dir)
        sync_entity(entity, raw, warehouse, backfill=True, strict=strict)
        stored = entity.open(spark, warehouse).read()
        return stored.agg(
            lit(raw.count()).cast("bigint").alias("rows_read"),
            count("*").alias("rows_stored"),
            _last_ts(stored),
            total("bad_values").alias("bad_values"),
        )

    return _report(
        spark, {entity.table: partial(backfill, entity) for entity in entities}
    )


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    strict: bool = False,
    overlap: int = 0,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Run the scheduled refresh: sync event tables by cursor, rebuild state tables, and extend market debt by block.

    Reports each table's row count before and after. All progress is tracked in the tables themselves, so the next run
    completes an interrupted one.
    """

    def summarize(rows_before: int, stored: DataFrame) -> DataFrame:
        rows_before_col = lit(rows_before).cast("bigint").alias("rows_before")
        return stored.agg(
            rows_before_col, count("*").alias("rows_after"), _last_ts(stored)
        )

    def refresh(entity: Entity) -> DataFrame:
        rows_before = entity.open(spark, warehouse).row_count
        sync_entity(
            entity,
            entity.source.raw(spark, data_dir),
            warehouse,
            strict=strict,
            overlap=overlap,
        )
        return summarize(rows_before, entity.open(spark, warehouse).read())

    def refresh_debt() -> DataFrame:
        return summarize(
            open_market_debt(spark, warehouse).row_count,
            extend_market_debt(spark, data_dir, warehouse),
        )

    jobs = {entity.table: partial(refresh, entity) for entity in entities}
    return _report(spark, {**jobs, DEBT_TABLE: refresh_debt})


def sync_configured_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    config_dir: str | None = None,
    backfill: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Refresh or backfill one table per JSON file in `config_dir` (default: the built-in configs for raw pages).

    Reports the rows written and the bad values per table. Each table's cursor is its own high-water mark, so the next
    run completes an interrupted one. A refresh parses only new pages, and backfills added columns.
    """

    def sync(entity: Entity) -> DataFrame:
        report = sync_entity(
            entity,
            entity.source.raw(spark, data_dir),
            warehouse,
            backfill=backfill,
            strict=strict,
        )
        return spark.sql(
            f"SELECT {report.rows_written}L AS rows_written, {report.bad_values}L AS bad_values"
        )

    return _report(
        spark,
        {
            entity.table: partial(sync, entity)
            for entity in load_entity_configs(config_dir)
        },
    )


def _open_with_stored_schema(
    spark: SparkSession, warehouse: str, name: str
) -> StoredTable | None:
    version = get_latest_version(spark, f"{warehouse}/{name}")
    if not version.number:
        return None
    if name == DEBT_TABLE:
        return open_market_debt(spark, warehouse)
    return (Entity.of_version(version) or find_entity(name)).open(spark, warehouse)


def open_stored_tables(
    spark: SparkSession, warehouse: str, *names: str
) -> list[StoredTable]:
    """Open the named tables with the schemas they were written with. Raise an error listing any that are missing."""
    tables = {name: _open_with_stored_schema(spark, warehouse, name) for name in names}
    if missing := [name for name, table in tables.items() if table is None]:
        raise MissingTableError(
            f"{warehouse} has no table {', '.join(missing)}; sync it first"
        )
    return [tables[name] for name in names]


def read_stored_tables(
    spark: SparkSession, warehouse: str, *names: str
) -> list[DataFrame]:
    """Read the tables returned by `open_stored_tables` as DataFrames."""
    return [table.read() for table in open_stored_tables(spark, warehouse, *names)]


def _as_decoded_source(builtin_entity: Entity, table: StoredTable) -> DataFrame:
    """Return the table's columns that are compatible with the decoded source, decoding any that were stored raw."""
    stored_entity = Entity.of_version(table.version) or builtin_entity
    encodings = {}
    for name, actual in (stored_entity.encodings | stored_entity.revision).items():
        expected = builtin_entity.feed.columns.get(name, actual)
        if actual == verbatim(expected.raw_type):
            encodings[name] = expected
        elif actual.value_type == expected.value_type:
            encodings[name] = verbatim(actual.value_type)
    return decode_columns(table.read(), encodings)


def create_reporting_session(spark: SparkSession, warehouse: str) -> SparkSession:
    """Create a session in which jobs read the built-in tables stored in `warehouse` instead of their raw sources.

    This avoids decoding and the deduplication shuffle, and does not require the raw sources. All jobs in the session
    see the current snapshot of each table, even during a concurrent sync. Jobs still read anything not stored from
    their data directory: other feeds, past versions of orders, positions and counters, and the raw rows used by audits.
    """
    session = clone_session(spark, {})
    tables = [
        (e, _open_with_stored_schema(session, warehouse, e.table))
        for e in (*ENTITIES, *load_entity_configs())
    ]
    if not (existing_tables := [(entity, table) for entity, table in tables if table]):
        raise MissingTableError(f"{warehouse} has no entity table; sync it first")
    for entity, table in existing_tables:
        register_source_override(entity.feed.name, _as_decoded_source(entity, table))
        logger.info(
            "%s: reading version %d of the stored table",
            entity.table,
            table.version.number,
        )
    return session


def register_stored_tables(
    spark: SparkSession, warehouse: str, entities: Sequence[Entity] | None = None
) -> None:
    """Register the stored tables (default: all built-in ones) as temp views for `spark.sql`, under their table names.

    Each view uses the schema its table was written with, so a column that is configured but not yet backfilled is
    absent rather than misleadingly null.
    """
    for entity in entities or (*ENTITIES, *load_entity_configs()):
        stored_entity = (
            Entity.of_version(get_latest_version(spark, f"{warehouse}/{entity.table}"))
            or entity
        )
        stored_entity.open(spark, warehouse).read().createOrReplaceTempView(
            entity.table
        )
    debt_table = open_market_debt(spark, warehouse)
    debt_table.read().createOrReplaceTempView(DEBT_TABLE)
    failed_blocks(debt_table).createOrReplaceTempView(FAILURE_REPORT)
