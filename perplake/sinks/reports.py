"""JSON and CSV report readers and writers.

Reports that grow with the data are directories of part files, which preserve the DataFrame's row order when read in
file name order. Every report is written to a staging location and moved into place only when complete, so a job can be
rerun with the same output path, and a failed job leaves the previous report intact.
"""

import logging
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import DecimalType, StructType

from perplake.sinks.files import ManagedFolder, SharedPath

logger = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
RECORDS_PER_WRITE = 10_000


def publish_folder(
    spark: SparkSession, uri: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` on an empty staging directory, then replace the directory at `uri` with it."""
    staging_dir = ManagedFolder(
        spark, uri.rstrip("/").rpartition("/")[0] or ".", "_draft"
    )
    try:
        write_fn(staging_dir.path)
        staging_dir.take_place_of(uri)
    except BaseException:
        staging_dir.remove()
        raise
    logger.info("wrote %s", uri)


def write_csv(report: DataFrame, uri: str) -> None:
    """Write CSV with a header, preserving whitespace and formatting decimals without scientific notation."""
    aliases = [f"_{index}" for index in range(len(report.columns))]
    select_exprs = [
        (
            f"try_cast({alias} AS string)"
            if isinstance(field.dataType, DecimalType)
            else alias
        )
        for alias, field in zip(aliases, report.schema, strict=True)
    ]
    formatted_df = report.toDF(*aliases).selectExpr(*select_exprs).toDF(*report.columns)
    publish_folder(
        report.sparkSession,
        uri,
        partial(formatted_df.write.csv, mode="append", **CSV_OPTIONS),
    )


def read_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Read a report written by `write_csv`, with every column as a string."""
    # Unquoted empty fields are always null. A sentinel nullValue stops quoted empty strings from becoming null too.
    return spark.read.csv(
        uri, multiLine=True, mode="FAILFAST", nullValue="\0", **CSV_OPTIONS
    )


def write_json_records(report: DataFrame, uri: str) -> None:
    """Write a report as JSON Lines, including null fields."""
    publish_folder(
        report.sparkSession,
        uri,
        partial(report.write.json, mode="append", ignoreNullFields=False),
    )


def publish_json_array(report: DataFrame, uri: str, order_by: str) -> DataFrame:
    """Publish a report as a single JSON array for web pages to load, and return the published records.

    Records are streamed through the driver one partition at a time, so any report size works. Use `write_json_records`
    for a parallel write.
    """
    records = report.orderBy(order_by).select(
        to_json(struct(*report.columns), {"ignoreNullFields": "false"})
    )

    def iter_chunks() -> Iterator[str]:
        yield "["
        for batch_index, rows in enumerate(
            batched(records.toLocalIterator(), RECORDS_PER_WRITE)
        ):
            yield ",\n" * (batch_index > 0) + ",\n".join(row[0] for row in rows)
        yield "]\n"

    SharedPath(report.sparkSession, uri).write_text(iter_chunks(), replace=True)
    logger.info("published %s", uri)
    return read_json_array(report.sparkSession, uri, report.schema)


def read_json_array(
    spark: SparkSession, uri: str, schema: StructType | str
) -> DataFrame:
    """Read the records from a file containing a single JSON array, failing on malformed input."""
    return spark.read.schema(schema).json(uri, multiLine=True, mode="FAILFAST")
