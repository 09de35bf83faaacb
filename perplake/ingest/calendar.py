"""The block calendar: a timestamp-to-block index used to resolve dates to snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lit, sequence, struct

from perplake.functions.periods import (
    HOUR,
    floor_to,
    format_iso_timestamp,
    start_of_day_ts,
)
from perplake.sinks.files import SharedPath
from perplake.sinks.reports import publish_json_array, read_json_array
from perplake.sources.feeds import CHAIN_BLOCKS
from perplake.workspace import resolve_run_folder

# The published calendar has a tick every three hours after midnight UTC on this date.
CALENDAR_ORIGIN = date(2022, 10, 28)
TICK_SECONDS = 3 * HOUR

CALENDAR_SCHEMA = "ts bigint, date string, block bigint, ts_block bigint"


def build_calendar_ticks(
    blocks_df: DataFrame,
    after_ts: int,
    through: int | None = None,
    interval: int = TICK_SECONDS,
) -> DataFrame:
    """Generate a tick every `interval` seconds after `after_ts`, each mapped to the first block at or after it.

    Ticks end at `through` or at the last block. `ts` is the tick time in milliseconds and `ts_block` is the block time
    in seconds. Blocks are aggregated to the first per interval; ticks in a gap are backfilled from the next block.
    """
    first_tick = after_ts + interval
    capped_ts = "ts" if through is None else f"least(ts, {through})"
    first_blocks_df = (
        blocks_df.filter(col("ts") >= first_tick)
        .groupBy(
            (floor_to(f"{capped_ts} - {after_ts}", interval) + after_ts).alias(
                "own_tick"
            )
        )
        .agg(F.min(struct("ts", "block")).alias("first"))
        .filter(col("own_tick") >= first_tick)
        .withColumn(
            "from_tick",
            lag("own_tick", default=after_ts).over(Window.orderBy("own_tick"))
            + interval,
        )
    )
    return first_blocks_df.withColumn(
        "tick", explode(sequence("from_tick", "own_tick", lit(interval)))
    ).select(
        (col("tick") * 1000).alias("ts"),
        format_iso_timestamp("tick").alias("date"),
        "first.block",
        col("first.ts").alias("ts_block"),
    )


def get_block_ranges(
    blocks_df: DataFrame, windows: Sequence[tuple[date, date]]
) -> list[tuple[int, int]]:
    """Return the blocks at the first and last calendar tick of each window (midnight to midnight, inclusive)."""
    days = [day for window in windows for day in window]
    ticks_df = build_calendar_ticks(
        blocks_df, start_of_day_ts(min(days)) - TICK_SECONDS, start_of_day_ts(max(days))
    )
    filter_clauses = (
        f"FILTER (WHERE ts DIV 1000 BETWEEN {start_of_day_ts(start)} AND {start_of_day_ts(end)})"
        for start, end in windows
    )
    agg_exprs = (
        f"array(count(*) {clause}, min_by(block, ts) {clause}, max_by(block, ts) {clause})"
        for clause in filter_clauses
    )
    window_stats = ticks_df.selectExpr(*agg_exprs).first()
    for (start, end), (count, _, _) in zip(windows, window_stats, strict=True):
        if count < 2:
            raise ValueError(
                f"the calendar has {count} ticks from {start} to {end}, but a window needs two"
            )
    return [(first, last) for _, first, last in window_stats]


def get_block_range(blocks_df: DataFrame, start: date, end: date) -> tuple[int, int]:
    """Return the block range for a single window. See `get_block_ranges`."""
    return get_block_ranges(blocks_df, [(start, end)])[0]


def extend_block_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
    origin: date = CALENDAR_ORIGIN,
) -> DataFrame:
    """Append ticks after the last one in `blocks.json` (or after `origin` if there are none) and return all ticks."""
    uri = f"{resolve_run_folder(spark, 'calendar', output_dir)}/blocks.json"
    blocks_df = CHAIN_BLOCKS.raw(spark, data_dir)
    through_ts = start_of_day_ts(through) if through else None
    if not SharedPath(spark, uri).exists():
        return publish_json_array(
            build_calendar_ticks(blocks_df, start_of_day_ts(origin), through_ts),
            uri,
            "ts",
        )
    published_df = read_json_array(spark, uri, CALENDAR_SCHEMA)
    last_tick_ms = published_df.agg(F.max("ts")).first()[0]
    after_ts = start_of_day_ts(origin) if last_tick_ms is None else last_tick_ms // 1000
    return publish_json_array(
        published_df.unionByName(build_calendar_ticks(blocks_df, after_ts, through_ts)),
        uri,
        "ts",
    )
