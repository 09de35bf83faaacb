"""Margin balance history per trader.

A trade reports the margin remaining in its market, so it overwrites that balance; a transfer increments it. Events
with the same timestamp are applied trades first, then transfers, with ties broken by id.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, max_by, when

from perplake.functions.amounts import net, total, totals
from perplake.operators.joins import union_by_name
from perplake.operators.running import to_balance_changes, with_running_aggregates
from perplake.session import run_concurrently
from perplake.sinks.reports import write_csv
from perplake.sources.feeds import TRADES, TRANSFERS
from perplake.sources.pages import BALANCES, read_records
from perplake.workspace import materialize, resolve_run_folder

# The stablecoin used as collateral. Its balance counts as cash, not futures margin.
WALLET_ASSET = "sUSD"
LARGEST_MARKETS = ("sAURQ", "sBRYX", "CYNEV", "DOVAQ")
ALL_ACCOUNTS = ()

TRADE_COLUMNS = ("account", "asset", "ts", "margin")
TRANSFER_COLUMNS = ("account", "asset", "ts", "size")


def margin_events(trades: DataFrame, transfers: DataFrame) -> DataFrame:
    """Union trades and transfers into events with `kind` and `amount` columns and lowercase accounts."""
    events = union_by_name(
        [
            trades.withColumns({"kind": lit("trade"), "amount": col("margin")}),
            transfers.withColumns({"kind": lit("transfer"), "amount": col("size")}),
        ]
    )
    valid_events = events.drop("margin", "size").dropna(
        subset=["account", "asset", "amount"]
    )
    return valid_events.withColumn("account", lower("account"))


def margin_changes(events: DataFrame) -> DataFrame:
    """Convert events to balance deltas (`change`) and event counts (`events`) per account, asset and timestamp."""
    balance_updates = events.groupBy("account", "asset", "ts").agg(
        expr("max_by(amount, id) FILTER (WHERE kind = 'trade')").alias("reset"),
        expr("coalesce(sum(amount) FILTER (WHERE kind = 'transfer'), 0)").alias(
            "added"
        ),
        count("*").alias("events"),
    )
    return to_balance_changes(balance_updates, ["account", "asset"])


def _sum_changes_where(assets: Column) -> Column:
    return total(when(assets, col("change")))


def _with_running_balances(
    deltas: DataFrame, balance_cols: Sequence[str], latest: Sequence[str] = ()
) -> DataFrame:
    return with_running_aggregates(
        materialize(deltas),
        ["account"],
        sums={name: name for name in balance_cols},
        latest={name: name for name in latest},
    )


def total_margin_history(events: DataFrame) -> DataFrame:
    """Return the event count and resulting `futures` margin across all markets per account and event timestamp."""
    futures = _sum_changes_where(col("asset") != WALLET_ASSET).alias("futures")
    return _with_running_balances(
        margin_changes(events).groupBy("account", "ts").agg(*totals("events"), futures),
        ["futures"],
    )


def balance_history(
    events: DataFrame, asset_filters: Mapping[str, Column]
) -> DataFrame:
    """Return running balances per account and event timestamp.

    `asset_filters` maps each output column name to a condition that selects the assets summed in it.
    """
    temp_cols = [f"_{i}" for i in range(len(asset_filters))]
    agg_exprs = [
        _sum_changes_where(cond).alias(name)
        for cond, name in zip(asset_filters.values(), temp_cols, strict=True)
    ]
    deltas = margin_changes(events).groupBy("account", "ts").agg(*agg_exprs)
    return _with_running_balances(deltas, temp_cols).toDF(
        "account", "ts", *asset_filters
    )


def margin_history_by_asset(events: DataFrame, assets: Sequence[str]) -> DataFrame:
    """Return balances per account and event timestamp, with a lowercase column per asset plus `other_assets`."""
    asset_filters = {asset: col("asset") == asset for asset in assets}
    history = balance_history(
        events, asset_filters | {"other_assets": ~col("asset").isin(*assets)}
    )
    return history.toDF(*map(str.lower, history.columns))


def margin_and_wallet_history(events: DataFrame, balances: DataFrame) -> DataFrame:
    """Return each account's `futures` margin, `wallet` balance and `total` at every event or wallet snapshot time."""
    wallet_snapshots = (
        balances.filter(col("symbol") == WALLET_ASSET)
        .dropna(subset=["account", "ts", "amount"])
        .selectExpr(
            "lower(account) AS account", "ts", "id AS observation", "amount AS wallet"
        )
    )
    balance_updates = (
        union_by_name([margin_changes(events), wallet_snapshots])
        .groupBy("account", "ts")
        .agg(
            _sum_changes_where(col("asset") != WALLET_ASSET).alias("futures"),
            max_by("wallet", "observation").alias("wallet"),
        )
    )
    history = _with_running_balances(balance_updates, ["futures"], latest=["wallet"])
    return history.withColumn("wallet", coalesce("wallet", lit(0))).withColumn(
        "total", net("futures", "wallet")
    )


def read_events(
    spark: SparkSession, data_dir: str, accounts: Sequence[str]
) -> DataFrame:
    """Read the margin events for `accounts` (case-insensitive). Pass `ALL_ACCOUNTS` to skip the filter."""
    trades = TRADES.read(spark, data_dir, *TRADE_COLUMNS)
    events = margin_events(trades, TRANSFERS.read(spark, data_dir, *TRANSFER_COLUMNS))
    return (
        events.filter(col("account").isin([account.lower() for account in accounts]))
        if accounts
        else events
    )


def write_events(events: DataFrame, folder: str) -> None:
    """Write the events to `margin_events` as CSV, sorted by account and then in the order they are applied."""
    sort_cols = ["account", "ts", "kind", "id"]
    write_csv(
        events.select(*sort_cols, "asset", "amount").orderBy(*sort_cols),
        f"{folder}/margin_events",
    )


def write_history(history: DataFrame, uri: str) -> None:
    write_csv(history.orderBy("account", "ts"), uri)


def portfolio_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each trader's total futures margin history. Write it to `portfolio` and its events to `margin_events`."""
    folder = resolve_run_folder(spark, "portfolio", output_dir)
    events = materialize(read_events(spark, data_dir, ALL_ACCOUNTS))

    def publish_history() -> DataFrame:
        history = materialize(total_margin_history(events))
        write_history(history, f"{folder}/portfolio")
        return history

    jobs = {"events": partial(write_events, events, folder), "history": publish_history}
    return run_concurrently(spark, jobs)["history"]


def portfolio_with_wallet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each trader's futures margin and stablecoin wallet history and write it to `portfolio_with_wallet`."""
    balances = read_records(spark, data_dir, BALANCES)
    history = materialize(
        margin_and_wallet_history(read_events(spark, data_dir, ALL_ACCOUNTS), balances)
    )
    write_history(
        history,
        f"{resolve_run_folder(spark, 'portfolio', output_dir)}/portfolio_with_wallet",
    )
    return history


def portfolio_by_asset(
    spark: SparkSession, data_dir: str, assets: Sequence[str] = LARGEST_MARKETS
) -> DataFrame:
    """Return each trader's margin history with one column per selected asset, forward-filled between events."""
    return margin_history_by_asset(read_events(spark, data_dir, ALL_ACCOUNTS), assets)
