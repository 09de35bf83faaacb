"""Base classes for streaming jobs.

Writes are idempotent: each table records the last batch applied to it and skips that batch on replay. A job that stops
between two table writes therefore completes the batch on restart without double counting.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from perplake.operators.joins import union_by_name
from perplake.operators.versions import get_latest_records
from perplake.sinks.folding_table import Fold, AggregatingTable
from perplake.sinks.stored_table import StoredTable
from perplake.sources.feeds import Feed


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and its tables together in `folder`, and resumes from them."""

    feeds: tuple[Feed, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"
        self._tables: dict[str, StoredTable] = {}

    @abstractmethod
    def writer(self, *raw_streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer from one raw stream per feed, without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, *raw_streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `every="1 minute"`, or else process available data and stop."""
        writer = self.writer(*raw_streams).option("checkpointLocation", self.checkpoint)
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def follow(
        self,
        data_dir: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query on the files that arrive for the job's feeds in `data_dir`."""
        session = self.stream_session()
        return self.start(
            *(
                feed.stream(session, data_dir, max_files_per_batch)
                for feed in self.feeds
            ),
            every=every,
        )

    def stream_session(self) -> SparkSession:
        """Return the session in which `follow` runs the query."""
        return self.spark

    def table(
        self, name: str, schema: str, key: Sequence[str], cluster_by: str | None = None
    ) -> StoredTable:
        """Open the latest version of one of the job's tables."""
        return self._open(
            name, lambda path: StoredTable(self.spark, path, schema, key, cluster_by)
        )

    def folding_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        reducer: Fold,
        bucketed: bool = False,
    ) -> AggregatingTable:
        """Open the latest version of one of the job's aggregating tables, to which a batch appends only its own rows."""
        return self._open(
            name,
            lambda path: AggregatingTable(
                self.spark, path, schema, key, reducer, bucketed=bucketed
            ),
        )

    def _open[Table: StoredTable](
        self, name: str, table_factory: Callable[[str], Table]
    ) -> Table:
        cached_table = self._tables.get(name)
        self._tables[name] = (
            cached_table.reopened()
            if cached_table
            else table_factory(f"{self.folder}/{name}")
        )
        return self._tables[name]


class TableBackedJob(StreamJob):
    """A job whose results must account for arbitrarily late and out-of-order rows.

    State lives in stored tables, and each batch's writes are proportional to its size. This suits additive metrics and
    rows that are looked up by time. For state that is looked up by key, see `StatefulJob`.
    """

    @abstractmethod
    def apply(self, batch: int, *feed_dfs: DataFrame) -> None:
        """Update the tables with one micro-batch, given as one decoded DataFrame per feed, including duplicates."""

    def writer(self, *raw_streams: DataFrame) -> DataStreamWriter:
        # A query has a single input, so the feeds are unioned, each packed into its own struct column.
        streams = zip(self.feeds, raw_streams, strict=True)
        packed = union_by_name(
            df.select(struct(*feed.columns).alias(feed.name)) for feed, df in streams
        )
        return packed.writeStream.foreachBatch(self._unpack_and_apply)

    def first_sightings(
        self, events: DataFrame, batch: int, key: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Deduplicate events within the batch and against all earlier batches.

        Only keys are stored. Duplicates share the same `indexed_at`, so a batch is checked only against the keys that
        were indexed around the same time.
        """
        keys = events.select(*key, unix_seconds("indexed_at").alias("indexed_ts"))
        new_keys = self.table(
            "seen", keys.schema.toDDL(), key, "indexed_ts"
        ).append_new(keys, batch=batch)
        return get_latest_records(events.drop("indexed_at"), key, key).join(
            new_keys, list(key), "left_semi"
        )

    def _unpack_and_apply(self, packed: DataFrame, batch: int) -> None:
        feed_dfs = (
            feed.decode(
                packed.filter(f"{feed.name} IS NOT NULL").select(f"{feed.name}.*")
            )
            for feed in self.feeds
        )
        self.apply(batch, *feed_dfs)
