"""The most recent trades and orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from perplake.sources.feeds import ORDERS, TRADES

DISPLAY_COLUMNS = ("ts", "account", "market_key", "order_type", "size")


def _get_latest_rows(df: DataFrame, kind: str, limit: int) -> DataFrame:
    sort_cols = [desc("ts"), "id"]
    row_num = row_number().over(Window.orderBy(*sort_cols))
    return (
        df.orderBy(*sort_cols)
        .limit(limit)
        .select(lit(kind).alias("kind"), row_num.alias("place"), "*")
    )


def recent_activity(
    spark: SparkSession,
    data_dir: str,
    account_type: str = "smart_margin",
    num_trades: int = 5,
    num_orders: int = 15,
) -> DataFrame:
    """Return the latest trades for one account type and the current revision of the latest orders."""
    fills = TRADES.scan(spark, data_dir, *DISPLAY_COLUMNS, "account_type").filter(
        col("account_type") == account_type
    )
    # The latest N trades fall within the latest N distinct timestamps, so only those rows need deduplicating.
    cutoff_ts = (
        fills.select("ts")
        .distinct()
        .orderBy(desc("ts"))
        .limit(num_trades)
        .agg(F.min("ts"))
        .scalar()
    )
    recent_fills = fills.filter(col("ts") >= cutoff_ts).drop("account_type").distinct()
    current_orders = ORDERS.read(spark, data_dir, *DISPLAY_COLUMNS, "status").drop(
        "indexed_at"
    )
    return _get_latest_rows(recent_fills, "trade", num_trades).unionByName(
        _get_latest_rows(current_orders, "order", num_orders), allowMissingColumns=True
    )
