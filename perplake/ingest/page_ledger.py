"""Tracks which raw pages a table has consumed, so that a refresh parses only new ones.

Pages are tracked by id rather than by cursor, since a late-arriving page may have a lower id and older rows than its
predecessors. A refresh must still give the same result as parsing all pages, so the ledger also stores the records
skipped for being behind the cursor. These take precedence over a late page's records with the same ids, and become
eligible for upsert if the cursor moves back.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct

from perplake.ingest.entities import Entity
from perplake.operators.joins import union_by_name
from perplake.operators.probing import Probe
from perplake.operators.versions import get_latest_records
from perplake.sinks.folding_table import AggregatingTable, make_upsert_reducer
from perplake.sinks.stored_table import StoredTable
from perplake.sources.pages import RECORD_ORDER
from perplake.workspace import materialize

LEDGER_METADATA_KEY = "page_ledger"
# New pages whose ids are about this far apart are read as separate ranges of the raw table.
PAGE_RANGE_SIZE = 64


class PageLedger:
    """The page ledger of an entity's `table`. With `afresh`, a new empty ledger attached by the table's next commit.

    A page is recorded only after its records are stored, so after an interruption in between it is simply parsed again.
    """

    def __init__(self, entity: Entity, table: AggregatingTable, afresh: bool = False):
        self.entity, self.table = entity, table
        name = None if afresh else table.version.notes.get(LEDGER_METADATA_KEY)
        name = name or f"pages-{uuid4().hex}"
        table.note({LEDGER_METADATA_KEY: name})
        spark = table.spark
        folder = f"{table.path}/{name}"
        reducer = make_upsert_reducer(["id"], RECORD_ORDER)
        schema = "page_id bigint, run int, records bigint, broken boolean"
        self.consumed = StoredTable(
            spark, f"{folder}/consumed", schema, ["page_id"], "page_id"
        )
        self.passed_over = AggregatingTable(
            spark,
            f"{folder}/passed_over",
            table.schema.toDDL(),
            table.key,
            reducer,
            table.cluster_by,
        )

    def unconsumed(self, raw_pages: DataFrame) -> DataFrame:
        """Return the entity's unconsumed pages. They are selected by id alone to avoid shuffling old page bodies."""
        pages = raw_pages.filter(col("entity") == self.entity.feed.name)
        if not self.consumed.row_count:
            return pages
        new_ids = materialize(
            pages.select("page_id").join(self.consumed.read(), "page_id", "left_anti")
        )
        return Probe.of(new_ids, ["page_id"], "page_id", cell=PAGE_RANGE_SIZE).matches(
            pages, "page_id"
        )

    def due(
        self, records: DataFrame, cursor: int | None
    ) -> tuple[DataFrame, DataFrame]:
        """Combine new `records` with known ones, and split them into those to upsert (from `cursor` on) and to skip.

        Records stored by an earlier refresh are excluded from both, since rewriting them would be a no-op.
        """
        is_eligible = (
            lit(True)
            if cursor is None
            else coalesce(col(self.entity.cursor) >= cursor, lit(False))
        )
        retained = union_by_name(
            [self.passed_over.read((cursor, None)), self.table.read((cursor, None))]
        )
        combined = records.unionByName(
            retained.filter(is_eligible).select(*records.columns)
        )
        candidates = materialize(get_latest_records(combined, ["id"], RECORD_ORDER))

        matches = union_by_name(
            table.read_matching(candidates) for table in (self.table, self.passed_over)
        )
        order = struct(*RECORD_ORDER)
        existing = matches.select(
            col("id").alias("_id"),
            order.alias("_order"),
            col("written_by").alias("_written_by"),
        )
        is_unchanged = (col("_order") == order) & (
            col("_written_by").eqNullSafe("refresh") | ~is_eligible
        )
        is_redundant = (col("_id") == col("id")) & (
            (col("_order") > order) | is_unchanged
        )
        changes = materialize(candidates.join(existing, is_redundant, "left_anti"))
        return changes.filter(is_eligible), changes.filter(~is_eligible)

    def enter(self, elements: DataFrame, skipped: DataFrame | None, run: int) -> None:
        """Mark the pages that produced `elements` as consumed. Call this only after their records are stored."""
        if skipped is not None and not skipped.isEmpty():
            self.passed_over.add(skipped.to(self.passed_over.schema))
        self.consumed.append(
            elements.groupBy("page_id").agg(
                lit(run).alias("run"),
                count("id").alias("records"),
                bool_or("broken").alias("broken"),
            )
        )
