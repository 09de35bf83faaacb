"""Continuous ingestion, including the late-arriving rows that a cursor-based refresh misses."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, spark_partition_id, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from perplake.functions.decoding import typed_schema
from perplake.functions.periods import HOUR
from perplake.ingest.entities import ORDER_TABLE, Entity, find_entity
from perplake.ingest.sync import upsert_raw_records
from perplake.sinks.folding_table import AggregatingTable, make_upsert_reducer
from perplake.sinks.stored_table import StoredTable
from perplake.sources.feeds import FEED_PAGES, ORDERS, TRADES
from perplake.sources.pages import BALANCES, RECORD_ORDER, parse_page_elements
from perplake.streaming.job import StreamJob, TableBackedJob
from perplake.streaming.supervision import StreamFailure, StreamSupervisor
from perplake.workspace import cached

logger = logging.getLogger(__name__)


class EntityRefresh(StreamJob):
    """Incrementally updates one warehouse table from its landed files, including arbitrarily late rows.

    `entity` is a built-in table or a JSON config file for a custom one, as in a batch sync. The table need not exist
    yet. Rows are upserted by content, so the job can also start from a new checkpoint on a table that already has them.
    A batch of events is checked only against stored rows for the same days, and a batch of revisions needs no lookup.
    """

    def __init__(
        self, spark: SparkSession, folder: str, warehouse: str, entity: str | Entity
    ):
        super().__init__(spark, folder)
        self.warehouse = warehouse
        self.entity = find_entity(entity) if isinstance(entity, str) else entity
        self.feeds = (self.entity.source,)
        self._stored = self.entity.open(spark, warehouse)

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        entity_df = (
            raw_df.filter(col("entity") == self.entity.feed.name)
            if self.entity.paged
            else raw_df
        )
        return entity_df.writeStream.foreachBatch(self._absorb)

    def _absorb(self, raw_df: DataFrame, _: int) -> None:
        self._stored = self._stored.reopened()
        upsert_raw_records(self.entity, raw_df, self._stored, self.warehouse)

    def result(self) -> DataFrame:
        return self._stored.reopened().read()


def run_warehouse_streams(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    entities: Sequence[Entity],
    every: str | None = None,
    max_files_per_batch: int | None = None,
    restarts: int = 0,
    on_failure: Callable[[StreamFailure], None] | None = None,
) -> None:
    """Run one `EntityRefresh` per table until all available data is stored, or indefinitely if `every` is set.

    Each job has its own checkpoint in the warehouse, so tables can be added later. A failed job does not block the
    others; `StreamSupervisor` reports it immediately and handles restarts.
    """
    jobs = {
        entity.table: EntityRefresh(
            spark, f"{warehouse}/_streams/{entity.table}", warehouse, entity
        )
        for entity in entities
    }
    StreamSupervisor(spark, jobs, restarts=restarts, on_failure=on_failure).run(
        data_dir, every, max_files_per_batch
    )


class BalanceIngest(TableBackedJob):
    """Maintains the typed table of wallet balances from landed pages, and quarantines malformed pages."""

    feeds = (FEED_PAGES,)

    def balances(self) -> AggregatingTable:
        reducer = make_upsert_reducer(["id"], RECORD_ORDER)
        return self.folding_table(
            "balances", BALANCES.record_schema, ["id"], reducer, bucketed=True
        )

    def quarantine(self) -> StoredTable:
        return self.table(
            "quarantine", "page_id bigint, broken_body string", ["page_id"]
        )

    def apply(self, batch: int, pages: DataFrame) -> None:
        with cached(
            parse_page_elements(pages.filter(col("entity") == BALANCES.name), BALANCES)
        ) as elements:
            self.quarantine().append_new(elements.filter("broken"), batch=batch)
            self.balances().add(
                elements.filter("id IS NOT NULL").withColumn(
                    "account", lower("account")
                ),
                batch=batch,
            )

    def result(self) -> DataFrame:
        return self.balances().read().drop("place")


class OrderRefresh(TableBackedJob):
    """Maintains the latest revision of each order, even when revisions arrive out of order."""

    feeds = (replace(ORDERS, columns={**ORDERS.columns, **ORDER_TABLE.types}),)

    def orders(self) -> AggregatingTable:
        schema = typed_schema(self.feeds[0].columns)
        return self.folding_table(
            "orders",
            schema,
            ["id"],
            make_upsert_reducer(["id"], ["indexed_at"]),
            bucketed=True,
        )

    def apply(self, batch: int, revisions: DataFrame) -> None:
        self.orders().add(revisions, batch=batch)

    def result(self) -> DataFrame:
        return self.orders().read()


class TradeDeduplication(StreamJob):
    """Writes each trade exactly once to an append-only table.

    Duplicates share the same `indexed_at`, so an id is evicted once the feed is `disorder_seconds` past that time,
    which bounds the state to that interval. Rows that arrive even later are not dropped: they are logged and
    deduplicated against the table's files for their time range instead. The first run fixes the number of state
    partitions at the session's number of shuffle partitions.
    """

    feeds = (
        TRADES.only(
            "account", "ts", "asset", "price", "size", "fees_paid", "indexed_at"
        ),
    )

    def __init__(
        self, spark: SparkSession, folder: str, watermark_delay_seconds: int = HOUR
    ):
        super().__init__(spark, folder)
        self.disorder_seconds = watermark_delay_seconds

    def trades(self) -> StoredTable:
        return self.table(
            "trades",
            f"{typed_schema(self.feeds[0].columns)}, indexed_ts bigint",
            ["id"],
            "indexed_ts",
        )

    def writer(self, trades: DataFrame) -> DataStreamWriter:
        decoded = self.feeds[0].decode(trades)
        # A row exactly on the watermark already counts as late, hence the extra second.
        watermarked = decoded.withWatermark(
            "indexed_at", f"{self.disorder_seconds + 1} seconds"
        )
        # Deduplicate within each input partition first, so that a heavily duplicated id does not skew a single task.
        locally_deduplicated = watermarked.withColumn(
            "split", spark_partition_id()
        ).dropDuplicates(["id", "indexed_at", "split"])
        deduplicated = locally_deduplicated.drop("split").dropDuplicates(
            ["id", "indexed_at"]
        )
        # The watermark silently drops late rows, so also union in all input rows to bypass it.
        combined = deduplicated.withColumn("is_new", lit(True)).union(
            decoded.withColumn("is_new", lit(False))
        )
        return combined.writeStream.foreachBatch(self._pass_on)

    def _pass_on(self, batch_df: DataFrame, batch: int) -> None:
        table = self.trades()
        late_cutoff = lit(table.high_water_mark).cast("bigint") - self.disorder_seconds
        with cached(
            batch_df.withColumn("indexed_ts", unix_seconds("indexed_at"))
        ) as df:
            new_df, late_df = df.filter("is_new"), df.filter(
                ~col("is_new") & (col("indexed_ts") < late_cutoff)
            )
            # count() evaluates the whole batch, which commits the state, so it must run even on a replay.
            if late_count := late_df.count():
                logger.warning(
                    "%d rows came over %d seconds out of order",
                    late_count,
                    self.disorder_seconds,
                )
                new_df = new_df.unionByName(
                    table.without_stored(late_df).join(
                        new_df.select("id"), "id", "left_anti"
                    )
                )
            table.append(new_df, batch=batch)

    def result(self) -> DataFrame:
        return self.trades().read().drop("indexed_ts")
