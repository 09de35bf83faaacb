"""Performance metrics for keepers, the third parties that execute delayed orders for a fee."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from perplake.functions.amounts import safe_divide
from perplake.functions.periods import month_start
from perplake.plans.orders.execution import orders_with_wait
from perplake.sources.feeds import ORDERS
from perplake.workspace import materialize


def summarise_keepers(revisions: DataFrame) -> DataFrame:
    """Compute the fill count, share of monthly fills, and mean and maximum wait per month and keeper."""
    keeper_stats = materialize(
        orders_with_wait(revisions, "keeper")
        .filter("status = 'Filled' AND keeper IS NOT NULL")
        .groupBy(month_start("ts").alias("month_start"), "keeper")
        .agg(
            count("*").alias("fills"),
            avg("wait").alias("mean_wait"),
            F.max("wait").alias("max_wait"),
        )
    )
    monthly_totals = keeper_stats.groupBy("month_start").agg(
        F.sum("fills").alias("all_fills")
    )
    return keeper_stats.join(monthly_totals, "month_start").select(
        *keeper_stats.columns, safe_divide("fills", "all_fills").alias("fill_share")
    )


def keeper_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keeper's wait times and share of filled orders by month."""
    return summarise_keepers(ORDERS.scan(spark, data_dir, "keeper", "status", "ts"))
