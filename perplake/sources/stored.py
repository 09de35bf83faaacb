"""Session-scoped overrides that make all jobs read stored tables instead of landed sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from perplake.functions.decoding import Encoding

# Template for the session config key that holds the name of a source's override view.
VIEW_SETTING = "spark.perplake.storedSource.{}"


class ColumnNotStoredError(LookupError):
    """A required column is missing from the stored table or has a different type."""


def register_source_override(source: str, df: DataFrame) -> None:
    """Register `df` (typed, one row per key) to replace the named feed or page entity for all jobs in its session."""
    view = f"stored_{source}"
    df.createOrReplaceTempView(view)
    df.sparkSession.conf.set(VIEW_SETTING.format(source), view)


def has_source_override(spark: SparkSession, source: str) -> bool:
    return bool(spark.conf.get(VIEW_SETTING.format(source), None))


def read_source_override(
    spark: SparkSession, source: str, columns: Mapping[str, Encoding]
) -> DataFrame | None:
    """Read `columns` from the override for `source`, or return None if no override is registered.

    A missing column raises, since falling back to the source would mix two different snapshots in one result.
    """
    if not (view := spark.conf.get(VIEW_SETTING.format(source), None)):
        return None
    df = spark.table(view)
    if missing := [name for name in columns if name not in df.columns]:
        raise ColumnNotStoredError(
            f"{source} is stored without {', '.join(missing)}; configure and sync it first"
        )
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {encoding.value_type}) AS `{name}`"
            for name, encoding in columns.items()
        )
    )
