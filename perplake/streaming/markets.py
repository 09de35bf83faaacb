"""Streaming per-market metrics."""

from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from perplake.functions.amounts import negate_amount, sum_by_sign, totals
from perplake.operators.joins import union_by_name
from perplake.plans.markets.pnl import FLOW_COLUMNS, union_market_flows, traders_pnl
from perplake.sinks.stored_table import StoredTable
from perplake.sources.chain import get_market_states
from perplake.sources.feeds import CHAIN_BLOCKS, POSITION_VERSIONS, TRADES, TRANSFERS
from perplake.streaming.job import TableBackedJob
from perplake.streaming.state import Rows, StatefulJob, reduce_state_by_key


class MarketPnl(TableBackedJob):
    """Maintains traders' PnL per market, from the latest market debt and cumulative transfers and fees."""

    feeds = (
        CHAIN_BLOCKS.only("ts", "markets"),
        TRANSFERS.only("asset", "size", "indexed_at"),
        TRADES.only("asset", "fees_paid", "indexed_at"),
    )

    def markets(self) -> StoredTable:
        amounts_ddl = ", ".join(
            f"{name} decimal(38,18)"
            for name in ("market_debt", *FLOW_COLUMNS, "net_pnl")
        )
        return self.table(
            "markets", f"asset string, debt_block bigint, {amounts_ddl}", ["asset"]
        )

    def apply(
        self, batch: int, blocks: DataFrame, transfers: DataFrame, trades: DataFrame
    ) -> None:
        markets = self.markets()
        debts = get_market_states(blocks, "market_debt").withColumnRenamed(
            "block", "debt_block"
        )
        incoming_flows = union_market_flows(transfers, trades).filter(
            "asset IS NOT NULL"
        )
        new_flows = self.first_sightings(incoming_flows, batch, ["is_trade", "id"])
        updated = (
            union_by_name([markets.read(), debts, new_flows])
            .groupBy("asset")
            .agg(
                F.max("debt_block").alias("debt_block"),
                max_by("market_debt", "debt_block").alias("market_debt"),
                *totals(*FLOW_COLUMNS),
            )
        )
        markets.replace(updated.withColumn("net_pnl", traders_pnl()), batch=batch)

    def result(self) -> DataFrame:
        return self.markets().read()


def _keep_latest_version(versions: Rows) -> Rows:
    return [max(versions, key=itemgetter(0))]


def _get_position_changes(before: Rows, after: Rows) -> Rows:
    """Return a position's versions before and after a batch, omitting closed ones, which do not affect the totals."""
    return [
        (is_current, block, is_open, *values)
        for is_current, versions in ((False, before), (True, after))
        for block, is_open, *values in versions
        if is_open
    ]


class OpenInterest(StatefulJob):
    """Maintains each market's open position count, long and short size, and margin.

    Each batch retracts the previous contribution of its positions and adds their current contribution.
    """

    feeds = (POSITION_VERSIONS.only("is_open", "asset", "size", "margin"),)
    amounts = ("long_size", "short_size", "margin")

    def markets(self) -> StoredTable:
        amounts_ddl = ", ".join(f"{name} decimal(38,18)" for name in self.amounts)
        return self.table(
            "markets", f"asset string, open_positions bigint, {amounts_ddl}", ["asset"]
        )

    def changes(self, versions: DataFrame) -> DataFrame:
        schema = f"is_current boolean, {versions.drop('id').schema.toDDL()}"
        return reduce_state_by_key(
            versions, ["id"], _keep_latest_version, _get_position_changes, schema
        )

    def store(self, changes: DataFrame, batch: int) -> None:
        markets = self.markets()
        retractions = self._by_market(changes.filter("NOT is_current")).withColumns(
            {
                "open_positions": -col("open_positions"),
                **{name: negate_amount(name) for name in self.amounts},
            }
        )
        updated = (
            union_by_name(
                [
                    markets.read(),
                    retractions,
                    self._by_market(changes.filter("is_current")),
                ]
            )
            .groupBy("asset")
            .agg(*totals("open_positions", *self.amounts))
        )
        markets.replace(updated.filter("open_positions > 0"), batch=batch)

    @staticmethod
    def _by_market(positions: DataFrame) -> DataFrame:
        return (
            positions.filter("is_open AND asset IS NOT NULL")
            .groupBy("asset")
            .agg(
                count("*").alias("open_positions"),
                *sum_by_sign("size", "long_size", "short_size"),
                *totals("margin"),
            )
        )

    def result(self) -> DataFrame:
        return self.markets().read()
