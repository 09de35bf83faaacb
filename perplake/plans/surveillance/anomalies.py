"""Detect trading days that are anomalous relative to both the trader's own history and their peers.

Either condition alone is common: a large trader always exceeds their peers, and a small one can easily double their
usual daily activity.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    unix_date,
    var_pop,
    when,
)

from perplake.functions.amounts import total, totals
from perplake.functions.periods import utc_day
from perplake.functions.trading import NOTIONAL_INPUTS, notional
from perplake.operators.joins import resolve_owner, union_by_name
from perplake.sources.feeds import ACCOUNT_OWNERS, TRADES, TRANSFERS
from perplake.workspace import materialize

SIGNALS = ("trades", "volume", "matched_volume", "margin_moved")
PEER_WINDOW_DAYS = 28
# Weight of the peer prior in a trader's baseline, in days. Its influence shrinks as the trader's own history grows.
PRIOR_DAYS = 3
# Floor on the log-scale standard deviation, so that a zero-variance history does not make every change an outlier.
MIN_STDDEV = 0.5


def compute_daily_trader_signals(
    trades: DataFrame, transfers: DataFrame, owners: DataFrame
) -> DataFrame:
    """Compute the `SIGNALS` for each owner and trading day.

    `matched_volume` is volume both bought and sold in the same market on the same day. `margin_moved` is the total
    margin transferred into or out of markets.
    """
    group_keys = ["account", utc_day("ts").alias("day")]
    buy_volume, sell_volume = (
        total(when(expr(side), notional())) for side in ("size > 0", "size < 0")
    )
    trade_totals = trades.groupBy(*group_keys, "asset").agg(
        count("*").alias("trades"),
        (buy_volume + sell_volume).alias("volume"),
        (2 * least(buy_volume, sell_volume)).alias("matched_volume"),
    )
    transfer_totals = transfers.groupBy(*group_keys).agg(
        expr("sum(abs(double(size))) AS margin_moved")
    )
    return (
        resolve_owner(
            union_by_name([trade_totals, transfer_totals]).filter(
                "account IS NOT NULL"
            ),
            owners,
        )
        .groupBy("account", "day")
        .agg(*totals(*SIGNALS))
        .filter("trades > 0")
    )


def _compute_peer_stats(daily_signals: DataFrame) -> DataFrame:
    """Compute each log signal's daily mean and variance across all traders over the trailing `PEER_WINDOW_DAYS`."""
    daily_sums = daily_signals.groupBy("day").agg(
        count("*").alias("peers"),
        *(F.sum(log1p(name)).alias(f"{name}_sum") for name in SIGNALS),
        *(F.sum(log1p(name) ** 2).alias(f"{name}_squares") for name in SIGNALS),
    )
    trailing_window = Window.orderBy(unix_date("day")).rangeBetween(
        1 - PEER_WINDOW_DAYS, 0
    )

    def mean(column: str) -> Column:
        return F.sum(column).over(trailing_window) / F.sum("peers").over(
            trailing_window
        )

    return daily_sums.select(
        "day",
        *(mean(f"{name}_sum").alias(f"{name}_mean") for name in SIGNALS),
        *(
            (mean(f"{name}_squares") - mean(f"{name}_sum") ** 2).alias(
                f"{name}_variance"
            )
            for name in SIGNALS
        ),
    )


def score_trader_days(daily_signals: DataFrame, threshold: float) -> DataFrame:
    """Score each trading day by its most anomalous `signal`.

    A signal's `score` is the lower of its z-scores against the trader's own history and against their peers.
    """
    history_window = (
        Window.partitionBy("account")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_days = count("*").over(history_window)

    def smooth(own_stat: Column, prior_col: str) -> Column:
        weighted_sum = past_days * coalesce(
            own_stat.over(history_window), lit(0.0)
        ) + PRIOR_DAYS * col(prior_col)
        return weighted_sum / (past_days + PRIOR_DAYS)

    def score_signal(name: str) -> Column:
        log_value = log1p(name)

        def z_score(mean: Column, variance: Column) -> Column:
            return (log_value - mean) / sqrt(greatest(variance, lit(MIN_STDDEV**2)))

        own_score = z_score(
            smooth(avg(log_value), f"{name}_mean"),
            smooth(var_pop(log_value), f"{name}_variance"),
        )
        peer_score = z_score(col(f"{name}_mean"), col(f"{name}_variance"))
        return struct(
            least(own_score, peer_score).alias("score"),
            lit(name).alias("signal"),
            own_score.alias("own_score"),
            peer_score.alias("peer_score"),
        )

    top_signal = greatest(*map(score_signal, SIGNALS))
    return (
        daily_signals.join(_compute_peer_stats(daily_signals), "day")
        .select(
            *daily_signals.columns,
            past_days.alias("past_days"),
            top_signal.alias("finding"),
        )
        .select(
            *daily_signals.columns,
            "past_days",
            "finding.*",
            (col("finding.score") >= threshold).alias("flagged"),
        )
    )


def unusual_account_days(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Score each owner's trading days, report the top signal, and flag scores at or above `threshold` for review."""
    trades = TRADES.read(spark, data_dir, "account", "asset", "ts", **NOTIONAL_INPUTS)
    transfers = TRANSFERS.read(spark, data_dir, "account", "ts", "size")
    daily_signals = materialize(
        compute_daily_trader_signals(
            trades, transfers, ACCOUNT_OWNERS.read(spark, data_dir)
        )
    )
    return score_trader_days(daily_signals, threshold)
