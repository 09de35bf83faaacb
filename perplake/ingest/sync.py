"""Backfill and incremental refresh of a single entity table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from perplake.functions.amounts import total
from perplake.functions.decoding import decode_with_bad_value_count
from perplake.ingest.entities import (
    CONFIG_METADATA_KEY,
    POSITION_TABLE,
    STATS_TABLE,
    TRADE_TABLE,
    Entity,
)
from perplake.ingest.evolution import (
    SchemaDiff,
    diff_schema,
    backfill_columns,
    require_same_schema,
)
from perplake.ingest.page_ledger import PageLedger
from perplake.operators.versions import get_latest_records, upsert
from perplake.sinks.folding_table import AggregatingTable
from perplake.sinks.stored_table import UNBOUNDED, WriteCheck, StoredTable
from perplake.sources.keyset import PageFetcher, keyset_scan
from perplake.workspace import cached, materialize, resolve_run_folder

logger = logging.getLogger(__name__)


class BadValuesError(ValueError):
    """Raised when a strict run cannot decode a value. The stored table is left unchanged."""


@dataclass
class SyncReport:
    """Write metrics for one sync run on a table.

    After a schema `change`, `rows_filled` counts the stored rows whose added columns were backfilled, and `rows_lost`
    those that got nulls because the source no longer has them. `bad_values_filled` counts the values that failed to
    decode during that backfill.
    """

    table: str
    strict: bool = False
    change: SchemaDiff = SchemaDiff()
    rows_written: int = 0
    bad_values: int = 0
    pages_parsed: int = 0
    rows_filled: int = 0
    rows_lost: int = 0
    bad_values_filled: int = 0

    def record(self, rows_written: int, bad_values: int) -> None:
        """Record the counts for the pending write. In strict mode, raise if there are any bad values."""
        self.rows_written, self.bad_values = rows_written, bad_values
        if self.strict and (count := self.bad_values + self.bad_values_filled):
            raise BadValuesError(f"{self.table}: {count} values could not be decoded")

    def log(self) -> None:
        if self.change.added:
            log_args = (
                ", ".join(self.change.added),
                self.rows_filled,
                self.bad_values_filled,
            )
            logger.info(
                "%s: added %s, and filled %d rows with %d bad values",
                self.table,
                *log_args,
            )
        if self.change.dropped:
            logger.warning("%s: dropped %s", self.table, ", ".join(self.change.dropped))
        if self.rows_lost:
            logger.warning(
                "%s: %d rows could not be filled, as the source has lost them",
                self.table,
                self.rows_lost,
            )
        logger.info(
            "%s: wrote %d rows with %d bad values",
            self.table,
            self.rows_written,
            self.bad_values,
        )

    @property
    def check(self) -> WriteCheck:
        return WriteCheck(col("bad_values"), self.record)


def _parse_pages(
    entity: Entity, pages: DataFrame, warehouse: str
) -> tuple[DataFrame, int]:
    """Return the pages' undecoded elements and the page count. Malformed pages go to the entity's quarantine table."""
    elements = materialize(entity.flatten(pages))
    num_pages, num_malformed = elements.selectExpr(
        "count_if(coalesce(place, 0) = 0)", "count_if(broken)"
    ).first()
    if num_malformed:
        logger.warning("%s: %d broken pages", entity.table, num_malformed)
        entity.open_quarantine(pages.sparkSession, warehouse).append_new(
            elements.filter("broken")
        )
    return elements, num_pages


def _decode_records(entity: Entity, source_df: DataFrame) -> DataFrame:
    return decode_with_bad_value_count(source_df, entity.revision | entity.encodings)


def decode_latest_records(entity: Entity, source_df: DataFrame) -> DataFrame:
    """Return the latest revision of each key, with the entity's decoded columns, its revision and `bad_values`."""
    return get_latest_records(
        _decode_records(entity, source_df),
        entity.feed.key,
        [*entity.feed.key, *entity.revision],
    )


@dataclass
class _SyncRun:
    """One sync run on an entity's `table`: a full overwrite if `is_load`, otherwise an upsert from `cursor` on."""

    entity: Entity
    table: StoredTable
    number: int
    is_load: bool
    cursor: int | None
    report: SyncReport

    def take_feed(self, raw: DataFrame) -> None:
        incoming = source_df = self.entity.flatten(raw)
        if self.cursor is not None:
            cursor_col = self.entity.cursor
            incoming = source_df.filter(
                self.entity.encodings[cursor_col].decode(f"`{cursor_col}`")
                >= self.cursor
            )
        self._store(decode_latest_records(self.entity, incoming), source_df)

    def take_pages(self, raw: DataFrame, warehouse: str) -> None:
        ledger = PageLedger(
            self.entity, self.table, afresh=self.is_load or bool(self.report.change)
        )
        elements, self.report.pages_parsed = _parse_pages(
            self.entity, ledger.unconsumed(raw), warehouse
        )
        source_df = elements.filter("id IS NOT NULL")
        updates = decode_latest_records(self.entity, source_df)
        skipped = None
        if self.table.version.files and not self.is_load:
            updates, skipped = ledger.due(updates, self.cursor)
        self._store(updates, source_df)
        if self.report.pages_parsed:
            ledger.enter(elements, skipped, self.number)

    def _store(self, updates: DataFrame, source_df: DataFrame) -> None:
        """Write the decoded `updates`. After a schema change, backfill the added columns from all of `source_df`."""
        table, report = self.table, self.report
        updates = _add_audit_columns(
            updates, "load" if self.is_load else "refresh", self.number
        )
        if self.is_load or not table.version.files:
            table.replace(updates, check=report.check)
            return
        updates = materialize(updates)
        backfilled = self._refilled(source_df) if report.change else None
        report.record(*updates.agg(F.count("*"), total("bad_values")).first())
        if backfilled is not None:
            table.replace(self._upserted(backfilled, updates))
        elif report.rows_written:
            # A revision can replace a row of any age, but a duplicate event has the same timestamp as the original.
            table.merge(
                updates,
                self._upserted,
                covering=UNBOUNDED if self.entity.revision else (self.cursor, None),
            )
        table.publish_notes()

    def _refilled(self, source_df: DataFrame) -> DataFrame:
        report = self.report
        result = backfill_columns(
            self.entity, report.change.added, self.table.read(), source_df
        )
        if report.change.added:
            report.rows_filled, report.rows_lost = (
                result.found,
                self.table.row_count - result.found,
            )
            report.bad_values_filled = result.bad_values
        return result.rows

    def _upserted(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        """Upsert `updates` into `stored`, preserving `first_run` for existing keys."""
        key = self.table.key
        joined = updates.join(
            stored.select(*key, col("first_run").alias("stored_run")), key, "left"
        )
        with_first_run = joined.withColumn(
            "first_run", coalesce("stored_run", "first_run")
        ).drop("stored_run")
        return upsert(stored, with_first_run, key)


def sync_entity(
    entity: Entity,
    raw: DataFrame,
    warehouse: str,
    *,
    backfill: bool = False,
    strict: bool = False,
    overlap: int = 0,
    run: int | None = None,
) -> SyncReport:
    """Sync the entity's table in `warehouse` from the `raw` rows of its source.

    A backfill overwrites the table. A refresh upserts the rows at or after the stored cursor. The bound is inclusive
    because more rows may have arrived within the same second. A row that arrives behind the cursor is missed until the
    next backfill, unless the refresh looks back by `overlap` seconds; `cursor_miss_audit` counts such rows.
    `run` is the run number written to `first_run`, and defaults to the next table version (1 for a full load).

    A refresh parses only unconsumed pages. If columns were added or dropped, it rewrites the table and backfills the
    added ones from the source. It rejects a change of type, key, cursor or source field.
    """
    table = entity.open(raw.sparkSession, warehouse)
    report = SyncReport(
        entity.table, strict, SchemaDiff() if backfill else diff_schema(entity, table)
    )
    table.note({CONFIG_METADATA_KEY: entity.to_config()})
    if backfill or not (entity.cursor or entity.paged):
        sync_run = _SyncRun(entity, table, run or 1, True, None, report)
    else:
        cursor = _get_resume_cursor(entity, table, overlap)
        sync_run = _SyncRun(
            entity, table, run or table.version.number + 1, False, cursor, report
        )
    if entity.paged:
        sync_run.take_pages(raw, warehouse)
    else:
        sync_run.take_feed(raw)
    report.log()
    return report


def sync_remote_entity(
    spark: SparkSession,
    entity: Entity,
    fetch: PageFetcher,
    warehouse: str,
    *,
    backfill: bool = False,
    strict: bool = False,
    overlap: int = 0,
    boundaries: Sequence[str] | None = None,
) -> SyncReport:
    """Run `sync_entity` against a paginated remote collection. A refresh fetches only the rows from its cursor on.

    A schema change triggers a one-time full fetch.
    """
    entity = replace(entity, paged=False)
    table = entity.open(spark, warehouse)
    since = (
        None
        if backfill or diff_schema(entity, table)
        else _get_resume_cursor(entity, table, overlap)
    )
    fields = [
        entity.path_of(name).partition(".")[0]
        for name in (*entity.feed.identity, *entity.columns)
    ]
    cursor = entity.cursor and entity.path_of(entity.cursor)
    raw = keyset_scan(
        spark,
        entity.source,
        fetch,
        fields,
        cursor=cursor,
        from_cursor=since,
        boundaries=boundaries,
    )
    return sync_entity(
        entity, raw, warehouse, backfill=backfill, strict=strict, overlap=overlap
    )


def upsert_raw_records(
    entity: Entity, raw: DataFrame, table: StoredTable, warehouse: str
) -> None:
    """Upsert `raw` rows into the entity's `table` regardless of timestamp, writing no more rows than were received.

    A stored row is replaced only by a newer revision, so the upsert is idempotent. A table that was written with a
    different configuration is rejected.
    """
    require_same_schema(entity, table)
    table.note({CONFIG_METADATA_KEY: entity.to_config()})
    records = (
        _parse_pages(entity, raw, warehouse)[0].filter("id IS NOT NULL")
        if entity.paged
        else entity.flatten(raw)
    )
    run = table.version.number + 1
    if isinstance(table, AggregatingTable):
        table.add(
            _add_audit_columns(decode_latest_records(entity, records), "stream", run)
        )
    else:
        # The table handles deduplication. Cache the batch, since its keys and timestamps are scanned before the write.
        with cached(
            _add_audit_columns(_decode_records(entity, records), "stream", run)
        ) as events:
            table.append_new(events)


def _get_resume_cursor(entity: Entity, table: StoredTable, overlap: int) -> int | None:
    high_water_mark = table.high_water_mark if entity.cursor else None
    return None if high_water_mark is None else high_water_mark - overlap


def _add_audit_columns(df: DataFrame, written_by: str, run: int) -> DataFrame:
    return df.withColumns({"first_run": lit(run), "written_by": lit(written_by)})


def _rebuild_table(
    entity: Entity,
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    strict: bool,
) -> DataFrame:
    warehouse = resolve_run_folder(spark, "warehouse", warehouse)
    sync_entity(
        entity,
        entity.source.raw(spark, data_dir),
        warehouse,
        backfill=True,
        strict=strict,
    )
    return entity.open(spark, warehouse).read()


def backfill_trades(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the trade table from the full feed, and return it with each row's count of bad values."""
    return _rebuild_table(TRADE_TABLE, spark, data_dir, warehouse, strict).select(
        *TRADE_TABLE.columns, "bad_values"
    )


def rebuild_positions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the position table with the current state of every position, open or closed, and return it."""
    return _rebuild_table(POSITION_TABLE, spark, data_dir, warehouse, strict).select(
        *POSITION_TABLE.columns
    )


def rebuild_account_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the account stats table with current lifetime counters, and return those covering all account types."""
    stored = _rebuild_table(STATS_TABLE, spark, data_dir, warehouse, strict)
    return stored.select(*STATS_TABLE.columns).drop("cross_margin_volume")
