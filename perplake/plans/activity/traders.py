"""Active trader counts and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
)

from perplake.functions.amounts import safe_divide
from perplake.functions.periods import utc_day, week_start
from perplake.operators.distinct import active_days
from perplake.sources.feeds import TRADES

ACTIVE_WINDOWS = (1, 7, 30)


def _count_window_entries(days: int) -> Column:
    return expr(f"count_if(coalesce(days_since >= {days}, true)) AS entering_{days}")


def _count_window_exits(days: int) -> Column:
    return expr(f"count_if(coalesce(days_until >= {days}, true)) AS leaving_{days}")


def _fill_missing_days(counts: DataFrame) -> DataFrame:
    """Fill gaps in the daily counts with a row of zeros for each missing `day`."""
    count_cols = counts.drop("day").columns
    dates_until_next = sequence(
        "day", coalesce(lead("day").over(Window.orderBy("day")) - 1, "day")
    )
    return (
        counts.withColumn("days", dates_until_next)
        .select(posexplode("days").alias("days_later", "day"), *count_cols)
        .selectExpr(
            "day", *(f"if(days_later = 0, {name}, 0) AS {name}" for name in count_cols)
        )
    )


def count_rolling_active(trades: DataFrame) -> DataFrame:
    """Compute exact distinct account counts over trailing windows, without exploding rows into every window.

    An account enters the n-day window on its first trade or when it trades after a gap of at least n days. It exits
    n days after a trade unless it trades again sooner. Each day's count is cumulative entries minus cumulative exits.
    """
    account_window = Window.partitionBy("account").orderBy("day")
    account_days = active_days(trades).select("account", utc_day("ts").alias("day"))
    activity_gaps = account_days.withColumns(
        {
            "days_since": datediff("day", lag("day").over(account_window)),
            "days_until": datediff(lead("day").over(account_window), "day"),
        }
    )
    entries_and_exits = activity_gaps.groupBy("day").agg(
        count_if(col("days_since").isNull()).alias("new_traders"),
        *map(_count_window_entries, ACTIVE_WINDOWS),
        *map(_count_window_exits, ACTIVE_WINDOWS),
    )

    day_window = Window.orderBy("day")

    def count_active(days: int) -> Column:
        exits = F.sum(f"leaving_{days}").over(
            day_window.rowsBetween(Window.unboundedPreceding, -days)
        )
        return (
            F.sum(f"entering_{days}").over(day_window) - coalesce(exits, lit(0))
        ).alias(f"active_{days}d")

    counts = _fill_missing_days(entries_and_exits).select(
        "day", *map(count_active, ACTIVE_WINDOWS), "new_traders"
    )
    return counts.withColumn("stickiness", safe_divide("active_1d", "active_30d"))


def rolling_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly active traders per calendar day, with new traders and stickiness (DAU/MAU)."""
    return count_rolling_active(TRADES.scan(spark, data_dir, "account", "ts"))


def measure_retention(trades: DataFrame) -> DataFrame:
    """Compute active traders and retention per cohort and number of weeks since the cohort started.

    Trades are pre-aggregated to one row per account and week before any window function runs. Every member trades in
    the cohort's first week, so the maximum weekly count equals the cohort size.
    """
    cohort_cols = ["cohort_week", "tracking_code"]
    account_weeks = (
        trades.filter("account IS NOT NULL")
        .groupBy("account", week_start("ts").alias("week"))
        .agg(F.min(struct("ts", "id", "tracking_code")).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("account")))
        .select(
            "week", week_start("first.ts").alias("cohort_week"), "first.tracking_code"
        )
    )
    return (
        account_weeks.groupBy(
            *cohort_cols,
            expr("int(datediff(week, cohort_week) DIV 7)").alias("weeks_since"),
        )
        .agg(count("*").alias("active_traders"))
        .withColumn(
            "cohort_size",
            F.max("active_traders").over(Window.partitionBy(*cohort_cols)),
        )
        .select(*cohort_cols, "weeks_since", "cohort_size", "active_traders")
        .withColumn("retention", safe_divide("active_traders", "cohort_size"))
    )


def trader_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for trader cohorts defined by the week and front end of their first trade."""
    return measure_retention(
        TRADES.scan(spark, data_dir, "account", "ts", "tracking_code")
    )
