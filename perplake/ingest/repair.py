"""Reconciles a stored table that has drifted from its feed, without a full reload.

A cursor-based refresh misses rows indexed behind the cursor and late revisions of old orders, and it retains rows that
the indexer has withdrawn. A backfill fixes all of these, but decodes, shuffles and rewrites the full history. A repair
compares only keys and revisions, then decodes and writes only the rows that differ.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from perplake.functions.amounts import total
from perplake.functions.decoding import decode_columns
from perplake.functions.periods import utc_day
from perplake.ingest.entities import ENTITIES, Entity
from perplake.ingest.evolution import require_same_schema
from perplake.ingest.sync import SyncReport, decode_latest_records
from perplake.ingest.warehouse import MissingTableError
from perplake.operators.joins import union_by_name
from perplake.operators.probing import Probe
from perplake.session import run_concurrently
from perplake.sinks.folding_table import AggregatingTable
from perplake.sinks.stored_table import StoredTable
from perplake.workspace import materialize

logger = logging.getLogger(__name__)

DRIFT_TYPES = ("missing", "outdated", "withdrawn")
INCREMENTAL_ENTITIES = tuple(entity for entity in ENTITIES if entity.cursor)


def find_drift(entity: Entity, raw: DataFrame, table: StoredTable) -> DataFrame:
    """Return each key that differs between the entity's `table` and its `raw` source, with the drift type in `_fault`.

    A key is `missing` if only the source has it, `outdated` if the source has a newer revision, and `withdrawn` if the
    source no longer has the key or its stored revision. `_time` is the clustering column of the latest source row,
    falling back to the stored row, and `_first_run` is the stored value. Rows with a null key or revision are ignored.

    Both sides go through a single aggregation, so each task shuffles a key once however many duplicates it reads.
    """
    key = list(entity.feed.key)
    time_cols = [table.cluster_by] if table.cluster_by else []
    revision = col(entity.feed.version) if entity.revision else lit(0)
    time_col = col(table.cluster_by) if time_cols else lit(None).cast("bigint")
    encodings = {
        name: entity.encodings[name] for name in (*key, *time_cols)
    } | entity.revision
    decoded = decode_columns(entity.flatten(raw), encodings)
    source = decoded.select(*key, revision.alias("_offered"), time_col.alias("_time"))
    stored = table.read().select(
        *key, revision.alias("_stored"), time_col.alias("_time"), "first_run"
    )
    grouped = union_by_name([source, stored]).dropna(subset=key).groupBy(*key)
    latest = grouped.agg(
        *(F.max(column).alias(column) for column in ("_offered", "_stored")),
        expr(
            "nvl2(max(_offered), max_by(_time, _offered), max_by(_time, _stored)) AS _time"
        ),
        F.max("first_run").alias("_first_run"),
    )
    drift_sql = "CASE WHEN _stored IS NULL THEN 'missing' WHEN _offered > _stored THEN 'outdated' ELSE 'withdrawn' END"
    return latest.filter("NOT _offered <=> _stored").select(
        *key, expr(drift_sql).alias("_fault"), "_time", "_first_run"
    )


def _fetch_latest_records(
    entity: Entity, raw: DataFrame, table: StoredTable, drift: DataFrame
) -> DataFrame:
    """Return the latest source row for each key in `drift`, decoded and with audit columns. No other row is decoded."""
    key, time_col = table.key, table.cluster_by
    typed_keys = {
        f"_key_{name}": entity.encodings[name].decode(f"`{name}`") for name in key
    }
    lookup_keys = drift.withColumnsRenamed(dict(zip(key, typed_keys, strict=True)))
    source = entity.flatten(raw).withColumns(typed_keys)
    # The scan can skip days without drift only if the raw time column is numeric.
    can_prune = time_col and not entity.encodings[time_col].can_be_bad
    matched = Probe.of(lookup_keys, list(typed_keys), "_time").matches(
        source, time_col if can_prune else None
    )
    first_run = coalesce("_first_run", lit(table.version.number + 1))
    latest = decode_latest_records(entity, matched).join(
        drift.select(*key, "_first_run"), key
    )
    return latest.withColumns(
        {"first_run": first_run, "written_by": lit("repair")}
    ).select(*table.schema.names)


def repair_entity(
    entity: Entity,
    raw: DataFrame,
    warehouse: str,
    *,
    strict: bool = False,
    drop_withdrawn: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert the table's missing and outdated rows in one commit, and return the pre-repair `find_drift` result.

    This requires no rewrite of existing files. Withdrawn rows are retained, since the source may simply have expired
    them. With `drop_withdrawn` they are deleted, or reverted to the older revision that the source still has, so the
    table matches a backfill. A table without drift is left unchanged, so the repair is idempotent. A `dry_run` writes
    nothing.
    """
    if entity.paged:
        raise ValueError(
            f"{entity.table}: pages must be parsed whole to be compared, so run a backfill instead"
        )
    table = entity.open(raw.sparkSession, warehouse)
    if not table.version.number:
        raise MissingTableError(
            f"{warehouse} has no table {entity.table}; sync it first"
        )
    require_same_schema(entity, table)
    drift = materialize(find_drift(entity, raw, table))
    counts = drift.agg(
        *(count_if(col("_fault") == kind).alias(kind) for kind in DRIFT_TYPES)
    ).first()
    logger.info(
        "%s: %d rows are missing, %d outdated and %d withdrawn", entity.table, *counts
    )
    has_deletes = drop_withdrawn and counts.withdrawn
    if dry_run or not (counts.missing or counts.outdated or has_deletes):
        return drift

    to_repair = drift if has_deletes else drift.filter("_fault != 'withdrawn'")
    updates = materialize(_fetch_latest_records(entity, raw, table, to_repair))
    report = SyncReport(entity.table, strict)
    report.record(*updates.agg(count("*"), total("bad_values")).first())
    if has_deletes:
        table.merge(
            to_repair,
            lambda stored, keys: stored.join(keys, table.key, "left_anti").unionByName(
                updates
            ),
        )
    elif isinstance(table, AggregatingTable):
        table.add(updates)
    else:
        # Range-partition the rows, since files spanning the full history would defeat data skipping on time lookups.
        table.append(
            updates.repartitionByRange(table.cluster_by)
            if table.cluster_by
            else updates
        )
    report.log()
    return drift


def repair_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    strict: bool = False,
    drop_withdrawn: bool = False,
    dry_run: bool = False,
    entities: Sequence[Entity] = INCREMENTAL_ENTITIES,
) -> DataFrame:
    """Upsert the rows and revisions that cursor-based refreshes missed, however late they arrived.

    Returns the counts of missing, outdated and withdrawn rows for each table and day with drift.
    Withdrawn rows are deleted only with `drop_withdrawn`, and a `dry_run` only reports.
    """

    def repair(entity: Entity) -> DataFrame:
        options = {
            "strict": strict,
            "drop_withdrawn": drop_withdrawn,
            "dry_run": dry_run,
        }
        drift = repair_entity(
            entity, entity.source.raw(spark, data_dir), warehouse, **options
        )
        return drift.select(
            lit(entity.table).alias("table_name"),
            utc_day("_time").alias("day"),
            "_fault",
        )

    drift_by_table = run_concurrently(
        spark, {entity.table: partial(repair, entity) for entity in entities}
    )
    counts = (count_if(col("_fault") == kind).alias(kind) for kind in DRIFT_TYPES)
    return (
        union_by_name(drift_by_table.values()).groupBy("table_name", "day").agg(*counts)
    )
