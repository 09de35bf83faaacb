"""Daily mark-to-market valuation of each trader's open positions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from perplake.functions.amounts import net, totals
from perplake.functions.periods import utc_day
from perplake.operators.joins import union_by_name, adaptive_lookup_join
from perplake.operators.versions import get_latest_records
from perplake.sources.feeds import POSITION_VERSIONS, TRADES
from perplake.workspace import materialize

HOLDING_COLUMNS = ("asset", "size", "avg_entry_price")


def _with_last_day(changes: DataFrame, key: str, trades: DataFrame) -> DataFrame:
    """Add each change's inclusive `last_day`: the day before the key's next change, capped at the last trade date."""
    last_trade_day = trades.agg(F.max(utc_day("ts"))).scalar()
    next_change_day = lead("day").over(Window.partitionBy(key).orderBy("day"))
    return changes.filter(col("day") <= last_trade_day).withColumn(
        "last_day", least(next_change_day - 1, last_trade_day)
    )


def _explode_to_days(changes: DataFrame) -> DataFrame:
    return changes.withColumn("day", explode(sequence("day", "last_day"))).drop(
        "last_day"
    )


def compute_closing_prices(trades: DataFrame) -> DataFrame:
    """Return each asset's daily `close` from its first priced trade onward, forward-filling gaps of any length."""
    trades_by_asset_day = trades.dropna(subset=["asset", "price"]).groupBy(
        "asset", utc_day("ts").alias("day")
    )
    closes = trades_by_asset_day.agg(max_by("price", struct("ts", "id")).alias("close"))
    return _explode_to_days(_with_last_day(closes, "asset", trades))


def get_daily_held_positions(versions: DataFrame, trades: DataFrame) -> DataFrame:
    """Return an end-of-day snapshot of each open position per `day`, using the highest block seen so far.

    Versions are first deduplicated to one per day. A version that arrives after one with a higher block is ignored.
    """
    daily_versions = get_latest_records(
        versions.withColumn("day", utc_day("ts")).dropna(subset="day"),
        ["id", "day"],
        ["block"],
    )
    running_max_block = F.max("block").over(Window.partitionBy("id").orderBy("day"))
    changes = _with_last_day(
        daily_versions.withColumn("highest", running_max_block).filter(
            "block = highest"
        ),
        "id",
        trades,
    )
    return _explode_to_days(
        changes.filter("is_open").dropna(subset=["account", *HOLDING_COLUMNS])
    )


def mark_to_market(versions: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute exposure and realised, unrealised and total PnL per account and day with a trade or an open position."""
    priced_positions = adaptive_lookup_join(
        get_daily_held_positions(versions, trades),
        materialize(compute_closing_prices(trades)),
        ["asset", "day"],
    )
    size = col("size").cast("double")
    holdings = priced_positions.select(
        "account",
        "day",
        lit(1).alias("positions"),
        isnull("close").cast("int").alias("unpriced"),
        F.abs(size * col("close")).alias("exposure"),
        (size * net("close", less=["avg_entry_price"])).alias("unrealised"),
    )
    trade_pnl = trades.dropna(subset="account").select(
        "account", utc_day("ts").alias("day"), "pnl", "fees_paid"
    )
    daily_totals = (
        union_by_name([holdings, trade_pnl])
        .groupBy("account", "day")
        .agg(*totals(*holdings.columns[2:], "pnl", "fees_paid"))
    )
    cumulative_window = Window.partitionBy("account").orderBy("day")
    return (
        daily_totals.withColumn(
            "realised", F.sum(net("pnl", less=["fees_paid"])).over(cumulative_window)
        )
        .withColumn("total_pnl", col("realised") + col("unrealised"))
        .drop("pnl", "fees_paid")
    )


def daily_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's daily exposure and total PnL, valuing open positions at that day's closing prices."""
    trades = materialize(
        TRADES.read(
            spark, data_dir, "account", "asset", "ts", "price", "pnl", "fees_paid"
        )
    )
    return mark_to_market(
        POSITION_VERSIONS.scan(
            spark, data_dir, "account", "ts", "is_open", *HOLDING_COLUMNS
        ),
        trades,
    )
