"""Stateful jobs that keep keyed state in Spark's RocksDB state store, so a batch reads only the keys it updates.

No watermark is set, because late rows must always be processed. State therefore grows without bound, but on executor
disk rather than in memory. Each batch writes a changelog to the checkpoint, which is used to recover state after an
executor is lost. The number of state partitions is fixed on the first run to the session's shuffle partition count.
"""

import json
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Context, Decimal, localcontext

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    NumericType,
    StringType,
    StructType,
)

from perplake.session import clone_session
from perplake.streaming.job import StreamJob
from perplake.workspace import cached, ship_package

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# Python's default decimal precision is 28 digits, but amounts have 38.
EXACT_DECIMAL_CONTEXT = Context(prec=60)

type Rows = Sequence[tuple]


def deduplicate_stream(
    events_df: DataFrame, key_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Deduplicate events by `key_cols`, within and across micro-batches.

    Each task drops exact duplicates before the shuffle, so a heavily duplicated event does not skew a single task.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return events_df.mapInArrow(deduplicate_locally, events_df.schema).dropDuplicates(
        list(key_cols)
    )


def _get_state_input_codec(
    row_schema: StructType,
) -> tuple[DataType, Callable[[Rows], object], Callable[..., Rows]]:
    """Return the column type, encoder and decoder used to pass a key's rows to the stateful operator.

    Spark converts each key's input to pandas separately, which is several times slower for a nested column than for a
    string. Rows are therefore serialized as JSON, unless they contain a type that JSON cannot represent.
    """
    if not all(
        isinstance(field.dataType, NumericType | StringType | BooleanType)
        for field in row_schema
    ):
        return (
            ArrayType(row_schema),
            list,
            lambda rows: [tuple(row.values()) for row in rows],
        )
    decimal_indices = {
        i
        for i, field in enumerate(row_schema)
        if isinstance(field.dataType, DecimalType)
    }

    def decode(payload: str) -> Rows:
        return [
            tuple(
                Decimal(value) if i in decimal_indices and value is not None else value
                for i, value in enumerate(row)
            )
            for row in json.loads(payload)
        ]

    return (
        StringType(),
        json.JSONEncoder(separators=(",", ":"), default=str).encode,
        decode,
    )


def reduce_state_by_key(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    reduce_fn: Callable[[Rows], Rows],
    emit_fn: Callable[[Rows, Rows], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Reduce rows into per-key state and emit `emit_fn(old_state, new_state)` for each key that a batch changes.

    The output has the key columns followed by the columns of `schema`. A key's state is `reduce_fn` applied to all of
    its rows, passed as tuples of the non-key columns. `reduce_fn` must return the same result whether or not some of
    its input was already reduced. This allows map-side pre-aggregation, so a hot key is shuffled as one partial
    aggregate per task.
    """
    key_fields = stream_df.select(*key_cols).schema.fields
    row_schema = stream_df.drop(*key_cols).schema.toNullable()
    state_schema = StructType().add("kept", ArrayType(row_schema))
    payload_type, encode_rows, decode_rows = _get_state_input_codec(row_schema)
    partial_schema = StructType([*key_fields]).add("kept", payload_type)
    partial_arrow_schema = to_arrow_schema(partial_schema)
    # A worker buffers state until it has enough output rows to flush, so emit a row for every key.
    no_changes_pdf = pd.DataFrame({"changed": [None]})

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            groups = defaultdict(list)
            for row in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                groups[row[: len(key_cols)]].append(row[len(key_cols) :])
            with localcontext(EXACT_DECIMAL_CONTEXT):
                payloads = [encode_rows(reduce_fn(rows)) for rows in groups.values()]
            yield pa.record_batch(
                [*zip(*groups, strict=True), payloads], partial_arrow_schema
            )

    def update_state(
        key: tuple, partials: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_state = new_state = (
            [tuple(row) for row in state.get[0]] if state.exists else []
        )
        with localcontext(EXACT_DECIMAL_CONTEXT):
            for pdf in partials:
                new_state = reduce_fn(
                    [
                        *new_state,
                        *(
                            row
                            for *_, payload in pdf.to_numpy()
                            for row in decode_rows(payload)
                        ),
                    ]
                )
            changes = (
                list(emit_fn(old_state, new_state)) if new_state != old_state else None
            )
        if changes is not None:
            state.update((new_state,))
        yield (
            pd.DataFrame({"changed": [[(*key, *row) for row in changes]]})
            if changes
            else no_changes_pdf
        )

    ship_package(stream_df.sparkSession)
    grouped = (
        stream_df.select(*key_cols, *row_schema.names)
        .mapInArrow(pre_aggregate, partial_schema)
        .groupBy(*key_cols)
    )
    output_schema = StructType().add(
        "changed", ArrayType(StructType([*key_fields, *StructType.fromDDL(schema)]))
    )
    updated_df = grouped.applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
    return updated_df.selectExpr("inline(changed)")


class StatefulJob(StreamJob):
    """A streaming job that uses Spark's stateful operators and writes only the changes they emit.

    `follow` runs the job in a separate session to avoid modifying the caller's. Streams passed to `start` should come
    from a session configured with `STATE_STORE_SETTINGS`.
    """

    @abstractmethod
    def changes(self, *feed_dfs: DataFrame) -> DataFrame:
        """Build the change stream from each feed's decoded stream, which may contain duplicates."""

    @abstractmethod
    def store(self, changes_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch of changes to the job's output."""

    def stream_session(self) -> SparkSession:
        return clone_session(self.spark, STATE_STORE_SETTINGS)

    def writer(self, *raw_dfs: DataFrame) -> DataStreamWriter:
        changes_df = self.changes(
            *(
                feed.decode(raw_df)
                for feed, raw_df in zip(self.feeds, raw_dfs, strict=True)
            )
        )
        return changes_df.writeStream.outputMode("update").foreachBatch(
            self._commit_and_store
        )

    def state(self) -> DataFrame:
        """Read the last stateful operator's `key` and `value` entries as of the latest batch, for inspection."""
        return self.stream_session().read.format("statestore").load(self.checkpoint)

    def _commit_and_store(self, changes_df: DataFrame, batch: int) -> None:
        with cached(changes_df) as cached_df:
            # count() evaluates the whole batch, which commits the state. This is required even for a replayed batch.
            if cached_df.count():
                self.store(cached_df, batch)
