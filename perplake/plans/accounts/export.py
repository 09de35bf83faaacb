"""Export margin histories for spreadsheets: sorted by time, with one column per asset plus the total."""

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, inline_outer, lit, struct

from perplake.functions.amounts import AMOUNT_TYPE
from perplake.plans.accounts.portfolio import (
    ALL_ACCOUNTS,
    WALLET_ASSET,
    balance_history,
    read_events,
    write_events,
    write_history,
)
from perplake.sinks.reports import read_csv
from perplake.workspace import materialize, resolve_run_folder


def format_asset_column_name(index: int, asset: str) -> str:
    """Return a name like `3:sETH`. The index avoids collisions with other columns or names that differ only in case."""
    return f"{index}:{re.sub(r'[%\x00-\x1f]', lambda match: quote(match[0]), asset)}"


def wide_margin_history(events_df: DataFrame) -> DataFrame:
    """Return each account's balances after every second with events: one column per asset, plus the `futures` total."""
    assets = sorted(events_df.agg(collect_set("asset")).first()[0])
    asset_filters = {
        format_asset_column_name(index, asset): col("asset") == asset
        for index, asset in enumerate(assets, start=1)
    }
    return balance_history(
        events_df, asset_filters | {"futures": col("asset") != WALLET_ASSET}
    )


def read_export(spark: SparkSession, uri: str) -> DataFrame:
    """Read an exported history in long format: a row per non-zero balance, or one with nulls if a line has none."""
    wide_df = read_csv(spark, uri)
    assets = [
        unquote(column_name.partition(":")[2]) for column_name in wide_df.columns[2:-1]
    ]
    positional_cols = [f"_{index}" for index in range(len(assets))]
    balances = array(
        *(
            struct(lit(asset), col(name).cast(AMOUNT_TYPE))
            for asset, name in zip(assets, positional_cols)
        )
    )
    nonzero_balances = F.filter(
        balances.cast(f"array<struct<asset string, balance {AMOUNT_TYPE}>>"),
        lambda entry: entry.balance != 0,
    )
    return wide_df.toDF("account", "ts", *positional_cols, "futures").select(
        "account",
        col("ts").cast("bigint"),
        inline_outer(nonzero_balances),
        col("futures").cast(AMOUNT_TYPE),
    )


def portfolio_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    accounts: Sequence[str] = ALL_ACCOUNTS,
) -> DataFrame:
    """Export the margin histories of the given `accounts` (case-insensitive), or of all traders by default.

    Writes `margin_events` and the wide `margin_history` as CSV sorted by account and time, and reads the latter back.
    """
    run_dir = resolve_run_folder(spark, "portfolio", output_dir)
    events_df = materialize(read_events(spark, data_dir, accounts))
    write_events(events_df, run_dir)
    write_history(wide_margin_history(events_df), f"{run_dir}/margin_history")
    return read_export(spark, f"{run_dir}/margin_history")
