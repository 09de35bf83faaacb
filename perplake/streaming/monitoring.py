"""Streaming metrics for monitoring indexer lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, unix_seconds

from perplake.functions.amounts import totals
from perplake.functions.periods import HOUR, floor_to
from perplake.operators.joins import union_by_name
from perplake.sinks.folding_table import AggregatingTable
from perplake.sources.feeds import FUNDING_RATES, TRADES, TRANSFERS
from perplake.streaming.job import TableBackedJob

FEED_HOUR_KEY = ["table_name", "hour_ts"]
SUM_COLUMNS = ("rows_served", "late_rows", "timed_rows", "lag_seconds")


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*FEED_HOUR_KEY).agg(
        *totals(*SUM_COLUMNS), F.max("max_lag_seconds").alias("max_lag_seconds")
    )


class IndexerLag(TableBackedJob):
    """Maintains row counts and the lag between event time and indexing time, per event feed and hour of indexing.

    `late_rows` counts rows indexed over an hour after their event, which is how a cursor-based refresh can miss rows.
    Duplicates are counted, since these metrics describe the indexer, not the exchange. Files may arrive in any order.
    """

    feeds = tuple(
        feed.only("ts", "indexed_at") for feed in (TRADES, TRANSFERS, FUNDING_RATES)
    )

    def hours(self) -> AggregatingTable:
        metrics_ddl = ", ".join(
            f"{name} bigint" for name in (*SUM_COLUMNS, "max_lag_seconds")
        )
        return self.folding_table(
            "hours",
            f"table_name string, hour_ts bigint, {metrics_ddl}",
            FEED_HOUR_KEY,
            _aggregate_by_hour,
        )

    def apply(self, batch: int, *rows: DataFrame) -> None:
        tagged_dfs = (
            df.withColumn("table_name", lit(feed.name))
            for feed, df in zip(self.feeds, rows, strict=True)
        )
        indexed_df = (
            union_by_name(tagged_dfs)
            .filter("indexed_at IS NOT NULL")
            .withColumn("indexed_ts", unix_seconds("indexed_at"))
        )
        lag = col("indexed_ts") - col("ts")
        metric_columns = {
            "hour_ts": floor_to("indexed_ts", HOUR),
            "rows_served": lit(1),
            "late_rows": (lag > HOUR).cast("int"),
            "timed_rows": lag.isNotNull().cast("int"),
            "lag_seconds": lag,
            "max_lag_seconds": lag,
        }
        self.hours().add(
            _aggregate_by_hour(indexed_df.withColumns(metric_columns)), batch=batch
        )

    def result(self) -> DataFrame:
        mean_lag = try_divide("lag_seconds", "timed_rows").alias("mean_lag_seconds")
        return (
            self.hours()
            .read()
            .select(
                *FEED_HOUR_KEY, "rows_served", "late_rows", mean_lag, "max_lag_seconds"
            )
        )
