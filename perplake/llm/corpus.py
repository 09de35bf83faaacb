"""Helpers for corpus jobs: table readers, document keys and storage for intermediate results."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from perplake.llm.texts import slice_text_column
from perplake.operators.joins import bloom_lookup_join, unique_column_name
from perplake.sinks.files import ManagedFolder
from perplake.workspace import shared_folder, ship_package

MAX_ID = 2**63 - 1
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Batches = Iterator[pa.RecordBatch]

_working_tables: ContextVar[list["WorkingTable"]] = ContextVar("working_tables")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def id_or_max(column: str = "doc_id") -> Column:
    return coalesce(col(column).cast("long"), lit(MAX_ID))


def document_key() -> Column:
    """Return a composite key that identifies and orders documents, even when ids are null or duplicated."""
    return struct(id_or_max().alias("id"), xxhash64(text_or_empty()).alias("digest"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a large array or map literal in a single JVM call, whereas `lit` makes one call per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def text_udf(
    func: Callable[[pa.Array], pa.Array | np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that calls it on batches of a few megabytes, without splitting any text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_text_column(texts):
                result = func(texts[row_slice])
                yield result if isinstance(result, pa.Array) else pa.array(result)

    ship_package(SparkSession.active())
    return arrow_udf(apply, return_type)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def join_lookup(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with the value for `key` in `lookup_df`, a materialized table of unique keys and their values.

    Unmatched keys get null. Uses `bloom_lookup_join`, which may scan `rows` more than once. Pass `spread_by` if the
    join key may be skewed.
    """
    key_col = unique_column_name(rows, "lookup_key")
    keyed_df = rows.withColumn(key_col, key).drop(output_col)
    return bloom_lookup_join(
        keyed_df, lookup_df.toDF(key_col, output_col), [key_col], spread_by
    ).drop(key_col)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class WorkingTable:
    """An intermediate result, materialized once in the shared folder so that it survives executor loss.

    If given, the `replaces` table is dropped as soon as this one has been written.
    """

    def __init__(
        self,
        rows: DataFrame,
        name: str,
        replaces: "WorkingTable | None" = None,
        **options: str,
    ):
        spark = rows.sparkSession
        self._folder = ManagedFolder(spark, shared_folder(spark), name)
        _working_tables.get([]).append(self)
        with _eager_shuffle_cleanup(spark):
            rows.write.options(**options).parquet(f"{self._folder.path}/rows")
        self.rows = spark.read.schema(rows.schema).parquet(f"{self._folder.path}/rows")
        if replaces:
            replaces.drop()

    @property
    def uri(self) -> str:
        """The URI of the Parquet directory, for tasks that read the files directly."""
        return f"{self._folder.uri}/rows"

    def drop(self) -> None:
        self._folder.remove()


@contextmanager
def result_of(job: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """Run `job` and yield its result. The working tables it created are dropped on exit, even if it fails."""
    token = _working_tables.set(created_tables := [])
    try:
        try:
            result_df = job()
        finally:
            _working_tables.reset(token)
        yield result_df
    finally:
        for table in created_tables:
            table.drop()


def materialize_job(
    job: Callable[[], DataFrame], name: str, replaces: WorkingTable | None = None
) -> WorkingTable:
    """Write the result of `job` to a working table, then drop the intermediate tables the job created."""
    with result_of(job) as result_df:
        return WorkingTable(result_df, name, replaces)
