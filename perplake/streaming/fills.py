"""Streaming join of placed orders with trades."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from perplake.functions.periods import DAY
from perplake.operators.joins import band_join
from perplake.operators.probing import Probe
from perplake.plans.orders.execution import FILL_JOIN_KEYS
from perplake.sinks.stored_table import StoredTable
from perplake.sources.feeds import ORDERS, TRADES
from perplake.streaming.job import TableBackedJob

PLACEMENT_KEY = ["id", "indexed_at"]
PLACEMENT_SCHEMA = "id string, indexed_at timestamp, placed_ts bigint"
FILL_KEY_SCHEMA = "abstract_account string, market_key string, size decimal(38,18)"


class OrderFills(TableBackedJob):
    """Matches each pending order with every trade that may have filled it within `max_wait_seconds`.

    Both sides are persisted, and each batch's new rows are joined with the other side's rows for the same days and join
    keys. A match is therefore written once, by the batch in which its second side arrives, however late that is.
    """

    feeds = (
        ORDERS.only(*FILL_JOIN_KEYS, "ts", "status"),
        TRADES.only(*FILL_JOIN_KEYS, "ts"),
    )
    max_wait_seconds = DAY

    def placements(self) -> StoredTable:
        return self.table(
            "placements",
            f"{PLACEMENT_SCHEMA}, {FILL_KEY_SCHEMA}",
            PLACEMENT_KEY,
            "placed_ts",
        )

    def trades(self) -> StoredTable:
        return self.table(
            "trades",
            f"trade_id string, trade_ts bigint, {FILL_KEY_SCHEMA}",
            ["trade_id"],
            "trade_ts",
        )

    def matches(self) -> StoredTable:
        schema = f"{PLACEMENT_SCHEMA}, trade_id string, wait_seconds bigint"
        return self.table("matches", schema, [*PLACEMENT_KEY, "trade_id"])

    def apply(self, batch: int, revisions: DataFrame, fills: DataFrame) -> None:
        placements = self.placements()
        trades = self.trades()
        pending = revisions.filter("status = 'Pending'").withColumnRenamed(
            "ts", "placed_ts"
        )
        new_placements = placements.append_new(pending, batch=batch)
        new_trades = trades.append_new(
            fills.withColumnsRenamed({"id": "trade_id", "ts": "trade_ts"}), batch=batch
        )
        max_wait = self.max_wait_seconds
        candidate_trades = trades.read_near(
            Probe.of(new_placements, FILL_JOIN_KEYS, "placed_ts", after=max_wait)
        )
        candidate_placements = placements.read_near(
            Probe.of(new_trades, FILL_JOIN_KEYS, "trade_ts", before=max_wait)
        )
        new_matches = self._match(new_placements, candidate_trades).unionByName(
            self._match(candidate_placements, new_trades)
        )
        self.matches().append(new_matches.distinct(), batch=batch)

    def _match(self, placements: DataFrame, trades: DataFrame) -> DataFrame:
        pairs = band_join(
            placements,
            trades,
            FILL_JOIN_KEYS,
            ("placed_ts", "trade_ts"),
            (0, self.max_wait_seconds),
        )
        return pairs.select(
            *PLACEMENT_KEY,
            "placed_ts",
            "trade_id",
            expr("trade_ts - placed_ts AS wait_seconds"),
        )

    def result(self) -> DataFrame:
        """Return all matches, plus one row with a null trade for each placement that is still unmatched."""
        joined = (
            self.placements()
            .read()
            .join(self.matches().read().drop("placed_ts"), PLACEMENT_KEY, "left")
        )
        return joined.select(*PLACEMENT_KEY, "trade_id", "placed_ts", "wait_seconds")
