"""Compute and publish daily exchange statistics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from perplake.functions.amounts import total, totals
from perplake.functions.periods import DAY
from perplake.operators.distinct import count_daily_distinct_accounts
from perplake.operators.joins import union_by_name
from perplake.session import run_concurrently
from perplake.sinks.reports import publish_json_array
from perplake.sources.feeds import AGGREGATE_STATS, TRADES
from perplake.sources.pages import SETTLED_ORDERS, read_records_and_log_malformed
from perplake.workspace import resolve_run_folder

V2_FILE = "daily_stats.json"
V3_FILE = "daily_stats_v3.json"
SIDED_FILE = "daily_stats_by_side.json"


def combine_daily_stats(
    daily_totals: DataFrame, activity: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Inner join the indexer's daily `measures` with daily trader counts from `activity` (`account`, `ts`).

    `cumulative_trades` is computed before the join, so days without traders still count towards later totals.
    """
    daily = daily_totals.groupBy("ts").agg(*totals(*measures))
    with_cumulative = daily.withColumn(
        "cumulative_trades", F.sum("trades").over(Window.orderBy("ts"))
    )
    return with_cumulative.join(count_daily_distinct_accounts(activity), "ts")


def aggregate_sided_daily_stats(buckets: DataFrame) -> DataFrame:
    """Aggregate per-market buckets into daily statistics.

    The buckets have no account ids to deduplicate on, so a trader is counted once per market and day.
    """
    cumulative_window = Window.orderBy("ts")
    daily = buckets.groupBy("ts").agg(
        (total("long_notional") + total("short_notional")).alias("volume"),
        *totals("trades", "traders"),
    )
    return daily.select(
        "ts",
        "volume",
        "trades",
        F.sum("trades").over(cumulative_window).alias("cumulative_trades"),
        col("traders").alias("unique_traders"),
        F.sum("traders").over(cumulative_window).alias("cumulative_traders"),
    )


def _publish(report: DataFrame, output_dir: str | None, file_name: str) -> DataFrame:
    return publish_json_array(
        report,
        f"{resolve_run_folder(report.sparkSession, 'stats', output_dir)}/{file_name}",
        "ts",
    )


def daily_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the v2 exchange's daily volume, trades and fees, with unique and cumulative trader counts."""
    measures = ("volume", "trades", "fees_protocol", "fees_frontend")
    buckets = AGGREGATE_STATS.read(
        spark, data_dir, "feed", "period", "asset", "ts", *measures
    )
    all_markets = buckets.filter(f"feed = 'v2' AND period = {DAY} AND asset = ''")
    report = combine_daily_stats(
        all_markets, TRADES.scan(spark, data_dir, "account", "ts"), measures
    )
    return _publish(report, output_dir, V2_FILE)


def daily_stats_v3(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the v3 exchange's daily volume and trades, with traders counted from its settled orders."""
    measures = ("volume", "trades")
    buckets = AGGREGATE_STATS.read(
        spark, data_dir, "feed", "period", "market_id", "ts", *measures
    )
    all_markets = buckets.filter(f"feed = 'v3' AND period = {DAY} AND market_id = '0'")
    report = combine_daily_stats(
        all_markets,
        read_records_and_log_malformed(spark, data_dir, SETTLED_ORDERS),
        measures,
    )
    return _publish(report, output_dir, V3_FILE)


def daily_stats_by_side(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily statistics from the feed that reports long and short notional per market."""
    columns = (
        "feed",
        "bucket",
        "ts",
        "long_notional",
        "short_notional",
        "trades",
        "traders",
    )
    buckets = AGGREGATE_STATS.read(spark, data_dir, *columns).filter(
        "feed = 'sided' AND bucket = 'daily'"
    )
    return _publish(aggregate_sided_daily_stats(buckets), output_dir, SIDED_FILE)


def publish_daily_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scheduled export: publish the v2 and v3 files to the URI `output_dir` and return a summary of each."""
    folder = resolve_run_folder(spark, "stats", output_dir)
    jobs = {V3_FILE: daily_stats_v3, V2_FILE: daily_stats}
    published = run_concurrently(
        spark,
        {name: partial(job, spark, data_dir, folder) for name, job in jobs.items()},
    )
    return union_by_name(
        records.agg(
            lit(file_name).alias("file_name"),
            count("ts").alias("records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *totals("volume", "trades"),
            max_by("cumulative_traders", "ts").alias("cumulative_traders"),
        )
        for file_name, records in published.items()
    )
