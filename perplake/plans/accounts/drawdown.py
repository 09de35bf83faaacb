"""Maximum drawdown of each trader's realised PnL."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct

from perplake.functions.amounts import net
from perplake.functions.periods import WEEK, floor_to
from perplake.sources.feeds import TRADES


def _drawdown_sort_key(depth: Column, ts_col: str) -> Column:
    """Return a sort key whose maximum is the largest drawdown, with ties going to the earliest."""
    return struct(depth.alias("depth"), (-col(ts_col)).alias("minus_ts"))


def _summarise_spans(trades_df: DataFrame) -> DataFrame:
    """Summarise each account's cumulative PnL per week, relative to its value at the start of that week."""
    week_window = Window.partitionBy("account", "span").orderBy("ts")
    net_pnl = net("coalesce(sum(pnl), 0)", less=["coalesce(sum(fees_paid), 0)"])
    return (
        trades_df.filter("account IS NOT NULL")
        .groupBy("account", "ts")
        .agg(count("*").alias("trades"), net_pnl.alias("gain"))
        .withColumn("span", floor_to("ts", WEEK))
        .withColumn("level", F.sum("gain").over(week_window))
        .withColumn("high", F.max("level").over(week_window))
        .groupBy("account", "span")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("gain").alias("gain"),
            F.max("high").alias("high"),
            F.min(struct("level", "ts")).alias("low"),
            F.max(_drawdown_sort_key(net("high", less=["level"]), "ts")).alias(
                "inner_fall"
            ),
        )
    )


def measure_drawdowns(trades_df: DataFrame) -> DataFrame:
    """Compute each account's trade count, net PnL, peak PnL, maximum drawdown and trough timestamp.

    A week's maximum drawdown either starts at a peak within the week or runs from an earlier peak to the week's low.
    Weeks can therefore be summarised in parallel, leaving one row per week for even the most active account.
    """
    prior_weeks_window = (
        Window.partitionBy("account")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_week_drawdown = _drawdown_sort_key(
        net("earlier_peak", less=["opening", "low.level"]), "low.ts"
    )
    return (
        _summarise_spans(trades_df)
        .withColumn("opening", coalesce(F.sum("gain").over(prior_weeks_window), lit(0)))
        .withColumn("peak", greatest(net("opening", "high"), lit(0)))
        .withColumn(
            "earlier_peak", coalesce(F.max("peak").over(prior_weeks_window), lit(0))
        )
        .groupBy("account")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("gain").alias("net_pnl"),
            F.max("peak").alias("peak_pnl"),
            F.max(greatest("inner_fall", cross_week_drawdown)).alias("fall"),
        )
        .selectExpr(
            "* EXCEPT (fall)",
            "fall.depth AS max_drawdown",
            "if(fall.depth > 0, -fall.minus_ts, NULL) AS trough_ts",
        )
    )


def account_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's realised PnL after fees, peak PnL, maximum drawdown and trough timestamp."""
    return measure_drawdowns(
        TRADES.read(spark, data_dir, "account", "ts", "pnl", "fees_paid")
    )
