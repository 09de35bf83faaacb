"""Fee attribution by market, front end and trader."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, row_number, when

from perplake.functions.amounts import safe_divide, total, totals
from perplake.functions.periods import month_start, utc_day
from perplake.functions.trading import NOTIONAL_INPUTS, notional
from perplake.operators.reshape import get_last_rows
from perplake.sinks.reports import write_csv
from perplake.sources.feeds import TRADES
from perplake.workspace import materialize, resolve_run_folder


def compute_fee_share_by_asset(trades: DataFrame) -> DataFrame:
    """Compute each asset's fees, fee share and rank. The unpartitioned windows process only one row per asset."""
    rank_window = Window.orderBy(desc("fees_paid"), "asset")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    asset_fees = (
        trades.filter("asset IS NOT NULL").groupBy("asset").agg(*totals("fees_paid"))
    )
    return asset_fees.select(
        "*",
        safe_divide("fees_paid", F.sum("fees_paid").over(total_window)).alias(
            "fees_paid_pct"
        ),
        row_number().over(rank_window).alias("place"),
    )


def fee_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fees per asset, with each asset's share of total fees and its rank."""
    return compute_fee_share_by_asset(
        TRADES.read(spark, data_dir, "asset", "fees_paid")
    )


def front_end_subtotals(daily_code_totals: DataFrame) -> DataFrame:
    """Sum `trades`, `fees_paid` and `volume` over three grouping sets: day and tracking code, day, and code."""
    level = (
        when(grouping("day") == 1, "code")
        .when(grouping("tracking_code") == 1, "day")
        .otherwise("day_code")
    )
    return (
        daily_code_totals.groupingSets(
            [["day", "tracking_code"], ["day"], ["tracking_code"]],
            "day",
            "tracking_code",
        )
        .agg(level.alias("level"), *totals("trades", "fees_paid", "volume"))
        .select("level", "day", "tracking_code", "trades", "fees_paid", "volume")
    )


def attribute_to_front_ends(trades: DataFrame) -> DataFrame:
    """Aggregate trade count, fees and volume at three levels: per day and tracking code, per day, and per code."""
    return front_end_subtotals(
        trades.filter("tracking_code IS NOT NULL")
        .groupBy(utc_day("ts").alias("day"), "tracking_code")
        .agg(
            count("*").alias("trades"),
            *totals("fees_paid"),
            total(notional()).alias("volume"),
        )
    )


def tracking_code_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recent_days: int = 25,
) -> DataFrame:
    """Attribute trades to the front end that routed them. Also write `codes_by_trades` and `recent_daily_fees`."""
    trades = TRADES.read(
        spark, data_dir, "ts", "tracking_code", "fees_paid", **NOTIONAL_INPUTS
    )
    report = materialize(attribute_to_front_ends(trades))
    folder = resolve_run_folder(spark, "tracking-codes", output_dir)
    trades_by_code = report.filter("level = 'code'").select("tracking_code", "trades")
    write_csv(
        trades_by_code.orderBy(desc("trades"), "tracking_code"),
        f"{folder}/codes_by_trades",
    )
    daily_fees = report.filter("level = 'day'").select("day", "fees_paid")
    write_csv(
        get_last_rows(daily_fees, "day", recent_days), f"{folder}/recent_daily_fees"
    )
    return report


def rank_fee_payers(trades: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` accounts by fees per market and month, with their individual and cumulative fee share."""
    group_cols = ["asset", "month_start"]
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("fees_paid"), "account")
    account_fees = (
        trades.filter("account IS NOT NULL AND asset IS NOT NULL")
        .groupBy("asset", month_start("ts").alias("month_start"), "account")
        .agg(count("*").alias("trades"), *totals("fees_paid"))
    )
    market_fees = account_fees.groupBy(*group_cols).agg(
        F.sum("fees_paid").alias("all_fees")
    )
    # Filtering directly on row_number lets each task keep only its local top N before the shuffle.
    top_payers = account_fees.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    with_cumulative = top_payers.withColumn(
        "fees_so_far", F.sum("fees_paid").over(rank_window)
    )
    return with_cumulative.join(market_fees, group_cols).select(
        *group_cols,
        "place",
        "account",
        "trades",
        "fees_paid",
        safe_divide("fees_paid", "all_fees").alias("fee_share"),
        safe_divide("fees_so_far", "all_fees").alias("cumulative_share"),
    )


def top_traders_per_market(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top fee payers per market and month, with their share of that market's monthly fees."""
    return rank_fee_payers(
        TRADES.read(spark, data_dir, "account", "asset", "ts", "fees_paid"), top_n
    )
