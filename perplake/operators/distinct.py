"""Exact distinct counts over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from perplake.functions.periods import DAY, floor_to


def active_days(activity: DataFrame) -> DataFrame:
    """Return the distinct non-null (`account`, `ts`) pairs, with `ts` truncated to the start of the UTC day."""
    valid_activity = activity.filter("account IS NOT NULL AND ts IS NOT NULL")
    return valid_activity.select("account", floor_to("ts", DAY).alias("ts")).distinct()


def count_daily_distinct_accounts(activity: DataFrame) -> DataFrame:
    """Return `unique_traders` and end-of-day `cumulative_traders` for each active day `ts`.

    Each account is counted as new on its first day, so the cumulative count is a running sum over one row per day.
    """
    first_day = F.min("ts").over(Window.partitionBy("account"))
    return (
        active_days(activity)
        .withColumn("is_new", col("ts") == first_day)
        .groupBy("ts")
        .agg(
            count("*").alias("unique_traders"), count_if("is_new").alias("new_traders")
        )
        .select(
            "ts",
            "unique_traders",
            F.sum("new_traders").over(Window.orderBy("ts")).alias("cumulative_traders"),
        )
    )
