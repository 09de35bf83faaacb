"""Reconciliation checks between different sources of the exchange's history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by, struct, when

from perplake.functions.amounts import net, totals
from perplake.operators.joins import join_null_safe
from perplake.operators.running import with_running_aggregates
from perplake.sinks.reports import write_csv
from perplake.sources.feeds import STAT_VERSIONS, TRADES
from perplake.sources.pages import OLD_TRADES, read_records
from perplake.workspace import materialize, resolve_run_folder


def compare_trade_feeds(old_trades: DataFrame, new_trades: DataFrame) -> DataFrame:
    """Return one row per id in either feed, with the old and new fees, their difference and a `status`."""
    old_side = old_trades.selectExpr(
        "id", "ts AS old_ts", "fees_paid AS old_fees", "true AS in_old"
    )
    new_side = new_trades.selectExpr(
        "id", "ts AS new_ts", "fees_paid AS new_fees", "true AS in_new"
    )
    status = (
        when(col("in_new").isNull(), "only_old")
        .when(col("in_old").isNull(), "only_new")
        .when(expr("old_fees <=> new_fees"), "same")
        .otherwise("changed")
    )
    return old_side.join(new_side, "id", "full").select(
        "id",
        coalesce("new_ts", "old_ts").alias("ts"),
        status.alias("status"),
        "old_fees",
        "new_fees",
        net("new_fees", less=["old_fees"]).alias("fee_diff"),
    )


def feed_totals(comparison: DataFrame) -> DataFrame:
    """Return the row count and total fees for each of the old and new feeds."""
    wide_totals = comparison.agg(
        expr("count_if(status != 'only_new') AS old_rows"),
        expr("count_if(status != 'only_old') AS new_rows"),
        *totals("old_fees", "new_fees"),
    )
    return wide_totals.selectExpr(
        "stack(2, 'old', old_rows, old_fees, 'new', new_rows, new_fees) AS (feed, rows, fees_paid)"
    )


def reconcile_trade_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the legacy and current trade feeds by id, and write each feed's row count and fees to `feed_totals`."""
    old_trades = read_records(spark, data_dir, OLD_TRADES)
    new_trades = TRADES.read(spark, data_dir, "ts", "fees_paid")
    comparison = materialize(compare_trade_feeds(old_trades, new_trades))
    write_csv(
        feed_totals(comparison),
        f"{resolve_run_folder(spark, 'reconciliation', output_dir)}/feed_totals",
    )
    return comparison


def compare_account_stats(stats: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the current counters minus the matching trade totals, with a `status`, per account in either input."""

    def aggregate_by_account(df: DataFrame, alias: str) -> DataFrame:
        metrics = struct(*totals("total_trades", "liquidations", "fees_paid", "pnl"))
        return (
            df.filter("account IS NOT NULL")
            .groupBy("account")
            .agg(metrics.alias(alias))
        )

    def amount_diff(metric: str) -> Column:
        return net(
            f"coalesce(counted.{metric}, 0)", less=[f"coalesce(observed.{metric}, 0)"]
        )

    def count_diff(metric: str) -> Column:
        return expr(f"coalesce(counted.{metric}, 0) - coalesce(observed.{metric}, 0)")

    trade_counters = trades.selectExpr(
        "*", "1 AS total_trades", "int(order_type = 'Liquidation') AS liquidations"
    )
    joined = aggregate_by_account(stats, "counted").join(
        aggregate_by_account(trade_counters, "observed"), "account", "full"
    )
    status = (
        when(col("observed").isNull(), "only_stats")
        .when(col("counted").isNull(), "only_trades")
        .when(col("counted") == col("observed"), "match")
        .otherwise("differs")
    )
    return joined.select(
        "account",
        status.alias("status"),
        count_diff("total_trades").alias("trades_diff"),
        count_diff("liquidations").alias("liquidations_diff"),
        amount_diff("fees_paid").alias("fees_diff"),
        amount_diff("pnl").alias("pnl_diff"),
    )


def reconcile_account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexer's lifetime counters for each account minus the totals computed from its trades."""
    stats = STAT_VERSIONS.read(
        spark, data_dir, "account", "total_trades", "liquidations", "fees_paid", "pnl"
    )
    return compare_account_stats(
        stats, TRADES.read(spark, data_dir, "account", "order_type", "fees_paid", "pnl")
    )


def find_position_breaks(trades: DataFrame) -> DataFrame:
    """Summarise each position's breaks: seconds with reported sizes, none of which equals the running sum of fills."""
    group_keys = ["position_id", "ts"]
    fills = materialize(
        trades.filter("position_id IS NOT NULL").select(
            *group_keys, "size", "position_size"
        )
    )
    fills_per_second = fills.groupBy(*group_keys).agg(
        *totals("size"),
        count("*").alias("trades"),
        (count("position_size") > 0).alias("has_report"),
    )
    reported_sizes = fills.selectExpr(
        *group_keys, "position_size AS expected_size", "true AS confirmed"
    ).distinct()
    break_ts = expr("if(has_report AND confirmed IS NULL, ts, NULL)")
    return (
        with_running_aggregates(
            fills_per_second, ["position_id"], sums={"expected_size": "size"}
        )
        .transform(
            join_null_safe, reported_sizes, [*group_keys, "expected_size"], "left"
        )
        .groupBy("position_id")
        .agg(
            F.sum("trades").alias("trades"),
            count(break_ts).alias("breaks"),
            F.min(break_ts).alias("first_break_ts"),
            min_by("expected_size", break_ts).alias("expected_size"),
        )
        .filter("breaks > 0")
    )


def position_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions whose fills do not sum to the reported position size, which suggests missing trades."""
    return find_position_breaks(
        TRADES.read(spark, data_dir, "position_id", "ts", "size", "position_size")
    )
