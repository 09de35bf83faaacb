"""Streaming per-trader metrics that depend on event order and must therefore handle late-arriving events."""

from collections.abc import Iterable
from decimal import Decimal
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, max_by

from perplake.functions.amounts import totals
from perplake.functions.periods import DAY, floor_to
from perplake.functions.trading import NOTIONAL_INPUTS, notional, volume_tier
from perplake.operators.joins import union_by_name, adaptive_lookup_join
from perplake.operators.probing import Probe
from perplake.plans.accounts.portfolio import (
    TRADE_COLUMNS,
    TRANSFER_COLUMNS,
    margin_events,
)
from perplake.plans.competitions.quests import QUEST_MIN_VOLUME, QUEST_START_BLOCK
from perplake.session import run_concurrently
from perplake.sinks.folding_table import AggregatingTable, make_upsert_reducer
from perplake.sinks.stored_table import StoredTable
from perplake.sources.feeds import CHAIN_BLOCKS, TRADES, TRANSFERS
from perplake.streaming.state import (
    Rows,
    StatefulJob,
    reduce_state_by_key,
    deduplicate_stream,
)

BALANCE_KEY = ["account", "asset"]
BALANCE_SCHEMA = "balance decimal(38,18), events bigint, last_ts bigint"
# If a key's transfers since its last trade cover more distinct seconds than this, they are aggregated by day.
MAX_RETAINED_SECONDS = 512


class BalanceEvent(NamedTuple):
    """A trade that sets the balance to `amount`, or the transfers from `first_ts` through `ts`, which add `amount`."""

    ts: int
    trade_id: str | None
    amount: Decimal
    events: int
    first_ts: int


def _aggregate_transfers(
    transfers: Iterable[BalanceEvent], seconds: int
) -> list[BalanceEvent]:
    aggregates = []
    for _, group in groupby(
        sorted(transfers, key=attrgetter("ts")), key=lambda event: event.ts // seconds
    ):
        timestamps, _, amounts, event_counts, first_timestamps = zip(
            *group, strict=True
        )
        aggregates.append(
            BalanceEvent(
                timestamps[-1],
                None,
                sum(amounts),
                sum(event_counts),
                min(first_timestamps),
            )
        )
    return aggregates


def since_last_trade(max_seconds: int, rows: Rows) -> list[BalanceEvent]:
    """Compact a key's state to its latest trade and the transfers since, aggregated by second or by day.

    The trade's event count includes all earlier events. A late-arriving trade can only move the latest trade forward
    in time, so earlier events are safe to discard.
    """
    events = [BalanceEvent(*row) for row in rows]
    last_trade = max(
        (event for event in events if event.trade_id is not None), default=None
    )
    transfers = _aggregate_transfers(
        (
            event
            for event in events
            if event.trade_id is None
            and (last_trade is None or event.ts >= last_trade.ts)
        ),
        1,
    )
    if len(transfers) > max_seconds:
        transfers = _aggregate_transfers(transfers, DAY)
    if last_trade is None:
        return transfers
    compacted_count = sum(event.events for event in events) - sum(
        event.events for event in transfers
    )
    return [last_trade._replace(events=compacted_count), *transfers]


def _compute_balance(_: Rows, moves: list[BalanceEvent]) -> list[tuple]:
    """Compute the balance. If the trade falls inside a transfer aggregate, exclude that day's transfers and set `left_out_from`."""
    (first, *rest), stats = moves, (sum(event.events for event in moves), moves[-1].ts)
    if first.trade_id is None or all(event.first_ts >= first.ts for event in rest):
        return [(sum(event.amount for event in moves), *stats, None)]
    return [
        (
            first.amount
            + sum(event.amount for event in rest if event.ts // DAY > first.ts // DAY),
            *stats,
            first.ts,
        )
    ]


def _add_excluded_transfers(
    balances: DataFrame, transfer_log: StoredTable, new_transfers: DataFrame
) -> DataFrame:
    """Add to each balance the logged and new transfers from its `left_out_from` to the end of that day."""
    gaps = balances.select(*BALANCE_KEY, "left_out_from").dropna()
    if gaps.isEmpty():
        return balances
    probe = Probe.of(gaps, BALANCE_KEY, "left_out_from", after=DAY)
    transfers = (
        transfer_log.read_near(probe)
        .unionByName(probe.matches(new_transfers))
        .distinct()
    )
    is_excluded = col("left_out_from").between(floor_to("ts", DAY), col("ts"))
    excluded = adaptive_lookup_join(
        transfers, gaps, BALANCE_KEY, spread_by=["id"]
    ).filter(is_excluded)
    grouped = union_by_name(
        [balances, excluded.select(*BALANCE_KEY, col("amount").alias("balance"))]
    ).groupBy(*BALANCE_KEY)
    return grouped.agg(*totals("balance", "events"), F.max("last_ts").alias("last_ts"))


class Portfolio(StatefulJob):
    """Maintains each trader's margin per asset: the margin after the last trade, plus the transfers since.

    A proxy has transfers but no trades of its own, so its state would grow with every transfer. Beyond
    `max_kept_seconds`, the state holds daily aggregates instead. If a trade falls inside such an aggregate, that day's
    transfers are re-read from the transfer log, so the limit never affects a balance.
    """

    feeds = (TRADES.only(*TRADE_COLUMNS), TRANSFERS.only(*TRANSFER_COLUMNS))

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_retained_seconds: int = MAX_RETAINED_SECONDS,
    ):
        super().__init__(spark, folder)
        self.max_kept_seconds = max_retained_seconds

    def balances(self) -> AggregatingTable:
        schema = f"account string, asset string, {BALANCE_SCHEMA}"
        return self.folding_table(
            "balances",
            schema,
            BALANCE_KEY,
            make_upsert_reducer(BALANCE_KEY, ["events"]),
        )

    def transfer_log(self) -> StoredTable:
        """Return the log of all received transfers, including duplicates."""
        schema = (
            "id string, account string, asset string, ts bigint, amount decimal(38,18)"
        )
        return self.table("transfer_log", schema, ["id"], "ts")

    def changes(self, trades: DataFrame, transfers: DataFrame) -> DataFrame:
        events = margin_events(trades, transfers)
        balance_events = deduplicate_stream(events, ["kind", "id"]).selectExpr(
            *BALANCE_KEY,
            "ts",
            "if(kind = 'trade', id, NULL) AS trade_id",
            "amount",
            "1L AS events",
            "ts AS first_ts",
        )
        reducer = partial(since_last_trade, self.max_kept_seconds)
        schema = f"{BALANCE_SCHEMA}, left_out_from bigint"
        return union_by_name(
            [
                reduce_state_by_key(
                    balance_events, BALANCE_KEY, reducer, _compute_balance, schema
                ),
                events.filter("kind = 'transfer'"),
            ]
        )

    def store(self, changes: DataFrame, batch: int) -> None:
        transfer_log = self.transfer_log()
        new_transfers = changes.filter("kind IS NOT NULL").select(
            *transfer_log.schema.names
        )
        balances = _add_excluded_transfers(
            changes.filter("kind IS NULL"), transfer_log, new_transfers
        )
        writes = {
            "transfer_log": partial(transfer_log.append, new_transfers, batch=batch),
            "balances": partial(self.balances().add, balances, batch=batch),
        }
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.balances().read()


def get_quest_start_ts(
    spark: SparkSession, data_dir: str, start_block: int = QUEST_START_BLOCK
) -> int | None:
    """Return the timestamp of the highest landed block at or below `start_block`, or None if there is none."""
    blocks = CHAIN_BLOCKS.raw(spark, data_dir).filter(col("block") <= start_block)
    return blocks.agg(max_by("ts", "block")).first()[0]


class TradeAggregate(NamedTuple):
    """An account's trades in one second. `credit` is their volume as a decimal, so its sum is order-independent."""

    ts: int
    trades: int
    volume: float
    credit: Decimal


def up_to_goal(goal: int, rows: Rows) -> list[TradeAggregate]:
    """Aggregate an account's trades by second until their volume reaches `goal`, merging later trades into that bucket.

    A late-arriving trade can only make the account reach the goal earlier, so the order of later trades is irrelevant.
    So is the order of zero-volume trades, which are merged into the preceding bucket.
    """
    buckets, cumulative_credit = [], 0
    for ts, trades, volume, credit in sorted(rows, key=itemgetter(0)):
        is_new_bucket = not buckets or (
            credit > 0 and cumulative_credit < goal and ts > buckets[-1].ts
        )
        bucket = (
            TradeAggregate(ts, 0, 0.0, Decimal(0)) if is_new_bucket else buckets.pop()
        )
        buckets.append(
            TradeAggregate(
                bucket.ts,
                bucket.trades + trades,
                bucket.volume + volume,
                bucket.credit + credit,
            )
        )
        cumulative_credit += credit
    return buckets


def _compute_quest_progress(
    goal: int, _: Rows, seconds: list[TradeAggregate]
) -> list[tuple]:
    timestamps, trade_counts, volumes, credits = zip(*seconds, strict=True)
    return [
        (
            sum(trade_counts),
            sum(volumes),
            timestamps[-1] if sum(credits) >= goal else None,
        )
    ]


class QuestProgress(StatefulJob):
    """Maintains each account's volume after `start_ts`, its tier, and the timestamp at which it reached `min_volume`."""

    feeds = (TRADES.only("account", "ts", **NOTIONAL_INPUTS),)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start_ts: int | None = None,
        min_volume: int = QUEST_MIN_VOLUME,
    ):
        super().__init__(spark, folder)
        self.start_ts = start_ts
        self.min_volume = min_volume

    def progress(self) -> AggregatingTable:
        schema = "account string, trades bigint, volume double, tier string, eligible_ts bigint"
        return self.folding_table(
            "progress",
            schema,
            ["account"],
            make_upsert_reducer(["account"], ["trades"]),
        )

    def changes(self, trades: DataFrame) -> DataFrame:
        if self.start_ts is not None:
            trades = trades.filter(col("ts") > self.start_ts)
        volume = coalesce(notional(), lit(0.0))
        credit = least(volume, lit(self.min_volume)).cast("decimal(38,12)")
        trade_volumes = deduplicate_stream(trades.filter("account IS NOT NULL")).select(
            "account",
            "ts",
            expr("1L AS trades"),
            volume.alias("volume"),
            credit.alias("credit"),
        )
        reducer, output_fn = (
            partial(fn, self.min_volume) for fn in (up_to_goal, _compute_quest_progress)
        )
        return reduce_state_by_key(
            trade_volumes,
            ["account"],
            reducer,
            output_fn,
            "trades bigint, volume double, eligible_ts bigint",
        )

    def store(self, changes: DataFrame, batch: int) -> None:
        self.progress().add(
            changes.withColumn("tier", volume_tier("volume")), batch=batch
        )

    def result(self) -> DataFrame:
        return self.progress().read()
