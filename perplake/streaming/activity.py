"""Streaming statistics of trading activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    current_timestamp,
    expr,
    flatten,
    grouping,
    max_by,
    size,
)

from perplake.functions.amounts import total, totals
from perplake.functions.periods import DAY, HOUR, floor_to
from perplake.functions.trading import NOTIONAL_INPUTS, notional
from perplake.operators.joins import union_by_name
from perplake.operators.sessions import aggregate_activity_spans, with_session_start
from perplake.sinks.folding_table import AggregatingTable, make_sum_reducer
from perplake.sinks.stored_table import StoredTable
from perplake.sources.feeds import TRADES
from perplake.streaming.job import TableBackedJob
from perplake.streaming.state import StatefulJob, deduplicate_stream

TURNOVER_COLUMNS = ("trades", "volume", "fees_paid")
TURNOVER_SCHEMA = "trades bigint, volume double, fees_paid decimal(38,18)"


def _build_turnover_aggs() -> list[Column]:
    return [
        count("*").alias("trades"),
        total(notional()).alias("volume"),
        *totals("fees_paid"),
    ]


class DailyStats(StatefulJob):
    """Maintains daily trades, volume and fees, and exact unique and cumulative trader counts.

    A single streaming aggregation tracks each day's turnover, each trader's active days, and the batches in which each
    (trader, day) pair appeared. Its output for a batch shows which pairs are new, and whether one of them precedes a
    trader's previous first day, in which case that day's new-trader count is decremented.
    """

    feeds = (TRADES.only("account", "ts", "fees_paid", **NOTIONAL_INPUTS),)

    def days(self) -> StoredTable:
        counts_ddl = "unique_traders bigint, new_traders bigint, cumulative_trades bigint, cumulative_traders bigint"
        return self.table("days", f"ts bigint, {TURNOVER_SCHEMA}, {counts_ddl}", ["ts"])

    def changes(self, incoming_trades: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp, which is checkpointed and so stable on replay.
        trades = deduplicate_stream(incoming_trades).withColumns(
            {"day": floor_to("ts", DAY), "seen_at": current_timestamp()}
        )
        return trades.groupingSets(
            [["day"], ["account"], ["day", "account"]], "day", "account"
        ).agg(
            (grouping("account") == 1).alias("is_whole_day"),
            *_build_turnover_aggs(),
            collect_set(floor_to("ts", DAY)).alias("days"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )

    def store(self, changes: DataFrame, batch: int) -> None:
        days = self.days()
        turnover = changes.filter("is_whole_day").select(
            col("day").alias("ts"), *TURNOVER_COLUMNS
        )
        # Turnover rows are full daily totals, so the one with the most trades is the latest. Trader counts are deltas.
        updated = (
            union_by_name([days.read(), turnover, self._trader_changes(changes)])
            .groupBy("ts")
            .agg(
                *(max_by(name, "trades").alias(name) for name in TURNOVER_COLUMNS),
                *totals("unique_traders", "new_traders"),
            )
        )
        running_window = Window.orderBy("ts")
        cumulative = {
            "cumulative_trades": F.sum("trades"),
            "cumulative_traders": F.sum("new_traders"),
        }
        days.replace(
            updated.withColumns(
                {name: agg.over(running_window) for name, agg in cumulative.items()}
            ),
            batch=batch,
        )

    @staticmethod
    def _trader_changes(changes: DataFrame) -> DataFrame:
        """Return the `unique_traders` and `new_traders` deltas per day `ts` from the batch's new (trader, day) pairs."""
        traders = (
            changes.filter("account IS NOT NULL AND (is_new OR day IS NULL)")
            .groupBy("account")
            .agg(
                collect_list("day").alias("new_days"),
                expr("first(days) FILTER (WHERE day IS NULL) AS days"),
            )
        )
        unique_trader_deltas = "transform(new_days, day -> (day AS ts, 1 AS unique_traders, 0 AS new_traders))"
        first_day = "array_min(days)"
        previous_first_day = "array_min(array_except(days, new_days))"
        new_trader_deltas = ", ".join(
            f"({day} AS ts, 0 AS unique_traders, {sign} AS new_traders)"
            for day, sign in ((first_day, 1), (previous_first_day, -1))
        )
        return traders.selectExpr(
            f"inline({unique_trader_deltas} || array({new_trader_deltas}))"
        ).filter("ts IS NOT NULL")

    def result(self) -> DataFrame:
        return self.days().read().drop("new_traders")


class SlidingVolume(TableBackedJob):
    """Maintains each market's trades, volume and fees in 24-hour windows that slide by one hour."""

    feeds = (TRADES.only("asset", "ts", "fees_paid", "indexed_at", **NOTIONAL_INPUTS),)

    def windows(self) -> AggregatingTable:
        schema = f"asset string, window_start bigint, {TURNOVER_SCHEMA}"
        key = ["asset", "window_start"]
        return self.folding_table(
            "windows", schema, key, make_sum_reducer(key, TURNOVER_COLUMNS)
        )

    def apply(self, batch: int, incoming_trades: DataFrame) -> None:
        trades = self.first_sightings(
            incoming_trades.filter("asset IS NOT NULL"), batch
        )
        # Pre-aggregate by hour to avoid exploding every trade into its 24 windows.
        hourly = trades.groupBy("asset", floor_to("ts", HOUR).alias("hour")).agg(
            *_build_turnover_aggs()
        )
        exploded = hourly.withColumn(
            "window_start",
            expr(f"explode(sequence(hour - {DAY - HOUR}, hour, {HOUR}))"),
        )
        self.windows().add(
            exploded.groupBy("asset", "window_start").agg(*totals(*TURNOVER_COLUMNS)),
            batch=batch,
        )

    def result(self) -> DataFrame:
        return self.windows().read()


class TradingSessions(TableBackedJob):
    """Sessionizes each trader's trades with a maximum gap of `gap_seconds`. A late trade can merge two sessions."""

    feeds = (TRADES.only("account", "asset", "ts", "fees_paid", "indexed_at"),)
    gap_seconds = HOUR // 2

    def sessions(self) -> AggregatingTable:
        metrics_ddl = "trades bigint, assets array<string>, fees_paid decimal(38,18)"
        schema = f"account string, start_ts bigint, end_ts bigint, {metrics_ddl}"
        return self.folding_table("sessions", schema, ["account"], self._join_up)

    def apply(self, batch: int, incoming_trades: DataFrame) -> None:
        aggs = (
            count("*").alias("trades"),
            collect_set("asset").alias("assets"),
            *totals("fees_paid"),
        )
        trades = self.first_sightings(
            incoming_trades.filter("account IS NOT NULL"), batch
        )
        self.sessions().add(
            aggregate_activity_spans(trades, ["account"], self.gap_seconds, *aggs),
            batch=batch,
        )

    def _join_up(self, spans: DataFrame) -> DataFrame:
        return (
            with_session_start(spans, ["account"], self.gap_seconds)
            .groupBy("account", col("session_start").alias("start_ts"))
            .agg(
                F.max("end_ts").alias("end_ts"),
                array_distinct(flatten(collect_set("assets"))).alias("assets"),
                *totals("trades", "fees_paid"),
            )
        )

    def result(self) -> DataFrame:
        return (
            self.sessions().read().withColumn("assets", size("assets").cast("bigint"))
        )
