"""Order fill rates, wait times and slippage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, when

from perplake.functions.amounts import net, safe_divide, total
from perplake.operators.joins import join_null_safe, nearest_join
from perplake.operators.ranking import exact_median
from perplake.sources.feeds import ORDERS, TRADES
from perplake.workspace import materialize

# Orders and trades share no id, so they are joined on these keys and the nearest timestamp.
FILL_JOIN_KEYS = ("abstract_account", "market_key", "size")


def orders_with_wait(revisions: DataFrame, *columns: str) -> DataFrame:
    """Return each order's latest `status`, `ts` and `columns`, plus its `wait` from placement to fill if filled."""
    orders = revisions.groupBy("id").agg(
        *(
            max_by(name, "indexed_at").alias(name)
            for name in (*columns, "status", "ts")
        ),
        expr("min(ts) FILTER (WHERE status = 'Pending')").alias("placed_ts"),
    )
    return orders.withColumn(
        "wait", expr("if(status = 'Filled', ts - placed_ts, NULL)")
    )


def summarise_outcomes(revisions: DataFrame) -> DataFrame:
    """Compute order counts by latest status, fill rate and wait times per market and order type."""
    group_cols = ["market_key", "order_type"]
    orders = orders_with_wait(revisions, *group_cols)
    order_counts = materialize(
        orders.groupBy(*group_cols, "status", "wait").agg(count("*").alias("orders"))
    )
    status_aggs = [
        total(when(col("status") == status, col("orders"))).alias(status.lower())
        for status in ("Filled", "Cancelled", "Pending")
    ]
    outcomes = order_counts.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count"),
        *status_aggs,
        F.max("wait").alias("max_wait"),
    )
    medians = exact_median(
        order_counts.filter("wait IS NOT NULL"), group_cols, "wait", "orders"
    )
    return join_null_safe(outcomes, medians, group_cols, "left").select(
        *outcomes.drop("max_wait").columns,
        safe_divide("filled", "order_count").alias("fill_rate"),
        col("median").alias("median_wait"),
        "max_wait",
    )


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate and the exact median and maximum wait from placement to fill per market and order type."""
    return summarise_outcomes(
        ORDERS.scan(spark, data_dir, "market_key", "order_type", "status", "ts")
    )


def measure_slippage(
    orders: DataFrame, trades: DataFrame, within_seconds: int
) -> DataFrame:
    """Join each filled order to the matching trade nearest in time and compute its slippage.

    `orders` must contain only the latest revision of each order.
    """
    fills = trades.selectExpr(
        *FILL_JOIN_KEYS, "id AS trade_id", "ts AS trade_ts", "price"
    )
    filled_orders = orders.filter("status = 'Filled'")
    matched = nearest_join(
        filled_orders,
        fills,
        FILL_JOIN_KEYS,
        ("ts", "trade_ts"),
        within_seconds,
        ("id", "trade_id"),
    )
    relative_diff = safe_divide(net("price", less=["target_price"]), "target_price")
    slippage = when(col("size") < 0, 0 - relative_diff).otherwise(relative_diff)
    return matched.select(
        "id", "keeper", "trade_id", "target_price", "price", slippage.alias("slippage")
    )


def order_slippage(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Return each filled order with its trade and its slippage as a fraction of the target price.

    Positive slippage means the fill was worse for the trader than the target.
    """
    orders = ORDERS.read(
        spark, data_dir, *FILL_JOIN_KEYS, "ts", "status", "keeper", "target_price"
    )
    return measure_slippage(
        orders,
        TRADES.scan(spark, data_dir, *FILL_JOIN_KEYS, "ts", "price"),
        within_seconds,
    )
