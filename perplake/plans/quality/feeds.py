"""Data quality audits of the raw entity feeds: key uniqueness, value validity and timeliness."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, unix_seconds, when

from perplake.functions.amounts import total
from perplake.functions.decoding import AMOUNT, HEX, market_key_hex
from perplake.functions.periods import utc_day
from perplake.operators.joins import union_by_name
from perplake.sinks.stored_table import StoredTable
from perplake.sources.feeds import (
    ENTITY_FEEDS,
    FUNDING_RATES,
    ORDERS,
    TRADES,
    TRANSFERS,
)
from perplake.workspace import resolve_run_folder

logger = logging.getLogger(__name__)

REJECT_SCHEMA = "table_name string, id string, column_name string, raw_value string, kind string, occurrences bigint"


def _with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")


def audit_keys(df: DataFrame) -> DataFrame:
    """Return one row of id uniqueness metrics. Rows are compared on all columns, with no assumptions about the feed."""
    counts_by_id = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy("id")
        .agg(F.sum("copies").alias("rows"), count("*").alias("variants"))
    )
    metrics = counts_by_id.agg(
        total("rows").alias("row_count"),
        total("variants").alias("distinct_rows"),
        count("id").alias("distinct_ids"),
        expr("count_if(rows > 1) AS repeated_ids"),
        expr("count_if(variants > 1) AS changing_ids"),
        expr("coalesce(max(rows), 0) AS max_rows_per_id"),
    )
    return metrics.selectExpr("*", "row_count = distinct_ids AS is_unique")


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate ids in each entity feed, and how many of them have differing content."""
    return union_by_name(
        _with_table_name(feed.name, audit_keys(feed.raw(spark, data_dir)))
        for feed in ENTITY_FEEDS
    )


def find_rejects(
    raw_df: DataFrame, amount_columns: Sequence[str], hex_columns: Sequence[str]
) -> DataFrame:
    """Count occurrences of each invalid value per id in the given columns. Missing columns are logged and skipped."""
    encodings = dict.fromkeys(amount_columns, AMOUNT) | dict.fromkeys(hex_columns, HEX)
    for missing_column in sorted(encodings.keys() - raw_df.columns):
        logger.warning(
            "column %s is not in the table and is not checked", missing_column
        )
        del encodings[missing_column]
    # Nearly all rows are valid, so filter them out before unpivoting.
    invalid_df = raw_df.filter(
        reduce(
            or_,
            (encoding.is_bad(name) for name, encoding in encodings.items()),
            lit(False),
        )
    )
    map_entries = ", ".join(f"'{name}', {name}" for name in encodings)
    is_hex = col("column_name").isin(*hex_columns)
    return (
        invalid_df.selectExpr(
            "id",
            f"explode(CAST(map({map_entries}) AS map<string, string>)) AS (column_name, raw_value)",
        )
        .filter(
            when(is_hex, HEX.is_bad("raw_value")).otherwise(AMOUNT.is_bad("raw_value"))
        )
        .withColumn("kind", when(is_hex, HEX.name).otherwise(AMOUNT.name))
        .groupBy("id", "column_name", "raw_value", "kind")
        .agg(count("*").alias("occurrences"))
    )


def decode_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the entity feeds' undecodable amount and hex values in the `rejects` table, and return it."""
    rejects = union_by_name(
        _with_table_name(
            feed.name,
            find_rejects(
                feed.raw(spark, data_dir), feed.encoded_as(AMOUNT), feed.encoded_as(HEX)
            ),
        )
        for feed in ENTITY_FEEDS
    )
    key_columns = ("table_name", "id", "column_name", "raw_value")
    quarantine = StoredTable(
        spark,
        f"{resolve_run_folder(spark, 'quarantine', output_dir)}/rejects",
        REJECT_SCHEMA,
        key_columns,
    )
    quarantine.replace(rejects)
    return quarantine.read()


def audit_cursor(df: DataFrame) -> DataFrame:
    """Simulate a nightly incremental load from `table_name`, `ts` and `indexed_at`, aggregating by second, then day."""
    group_keys = ["table_name", "day"]
    per_second = (
        df.withColumn("indexed_ts", unix_seconds("indexed_at"))
        .groupBy("table_name", utc_day("indexed_ts").alias("day"), "ts")
        .agg(count("*").alias("rows"), expr("max(indexed_ts - ts) AS lag"))
    )
    prior_days_window = (
        Window.partitionBy("table_name")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cursors = per_second.groupBy(*group_keys).agg(
        F.max(F.max("ts")).over(prior_days_window).alias("cursor_ts")
    )
    return (
        per_second.join(cursors, group_keys, "left")
        .groupBy(*group_keys, "cursor_ts")
        .agg(
            F.sum("rows").alias("rows_indexed"),
            expr("sum(if(ts < cursor_ts, rows, 0)) AS rows_missed"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def cursor_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per event feed and day the maximum indexer lag and the late rows a nightly cursor-based load misses."""
    feeds = (
        feed.only("ts", "indexed_at") for feed in (TRADES, TRANSFERS, FUNDING_RATES)
    )
    return audit_cursor(
        union_by_name(
            _with_table_name(
                feed.name, feed.decode(feed.raw(spark, data_dir)).distinct()
            )
            for feed in feeds
        )
    )


def market_key_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each market's canonical key with its counts of raw key variants, trades, orders and funding updates."""
    feeds = {"trades": TRADES, "order_count": ORDERS, "funding_updates": FUNDING_RATES}
    key_references = union_by_name(
        _with_table_name(name, feed.raw(spark, data_dir).select("id", "market_key"))
        for name, feed in feeds.items()
    )
    # Unpivot each row into its id and its raw market key, so a single distinct() deduplicates both.
    unpivot_expr = expr(
        "stack(2, table_name, id, 'spellings', market_key) AS (table_name, fact)"
    )
    count_columns = ["spellings", *feeds]
    return (
        key_references.withColumn("decoded", HEX.decode("market_key"))
        .select(col("decoded").alias("market_key"), unpivot_expr)
        .distinct()
        .filter("market_key IS NOT NULL")
        .groupBy("market_key")
        .agg(
            *(count_if(col("table_name") == name).alias(name) for name in count_columns)
        )
        .select(
            "market_key",
            market_key_hex("market_key").alias("canonical_key"),
            *count_columns,
        )
    )
