"""Sessionize events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from perplake.functions.periods import floor_to


def aggregate_activity_spans(
    events_df: DataFrame, keys: Sequence[str], gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Return one row per key and `slot` (a bucket of `gap_seconds`), with `start_ts`, `end_ts` and the `aggregates`.

    Events in the same bucket always belong to the same session, so this pre-aggregation preserves session boundaries.
    """
    return events_df.groupBy(*keys, floor_to("ts", gap_seconds).alias("slot")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), *aggregates
    )


def with_session_start(
    spans_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add `session_start` to possibly overlapping spans; a session ends after more than `gap_seconds` of inactivity.

    Pass the output of `aggregate_activity_spans` or completed sessions, not raw events. Each key then has at most
    about one row per time bucket, regardless of its event volume.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts")
    idle_seconds = col("start_ts") - F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "session_start",
        when(idle_seconds.isNull() | (idle_seconds > gap_seconds), col("start_ts")),
    )
    return flagged_df.withColumn("session_start", F.max("session_start").over(window))
