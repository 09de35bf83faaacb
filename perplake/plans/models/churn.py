"""Churn prediction for recently active traders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    sequence,
)

from perplake.functions.amounts import total
from perplake.functions.periods import DAY, start_of_day_ts, utc_day
from perplake.functions.trading import NOTIONAL_INPUTS, notional
from perplake.plans.models.classifier import report_quality, with_probability
from perplake.sources.feeds import TRADES
from perplake.workspace import materialize

LOOKBACK_DAYS = 60
HORIZON_DAYS = 30

# Aggregates over an account's trading days in the lookback window. `age` is the number of days before the cutoff.
FEATURES = {
    "silence": "min(age)",
    "tenure": "max(age)",
    "active_days": "count(*)",
    "late_days": "count_if(age <= 14)",
    "trade_count": "sum(trades)",
    "traded": "sum(volume)",
    "late_liquidations": "sum(if(age <= 30, liquidations, 0))",
}


def build_churn_examples(trades: DataFrame, cutoff: date) -> DataFrame:
    """Build labelled examples for recently active accounts at `cutoff` and at each earlier cutoff.

    `horizons_back` is the number of horizons before `cutoff`. Each example has features from before its own cutoff and
    a `churned` label. Labels for earlier cutoffs are all known by `cutoff`, so training on them leaks no future data.
    """
    before_horizon_end = col("ts") < start_of_day_ts(cutoff) + HORIZON_DAYS * DAY
    daily_activity = (
        trades.filter(before_horizon_end & col("account").isNotNull())
        .groupBy("account", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("trades"),
            total(notional()).alias("volume"),
            count_if(col("order_type") == "Liquidation").alias("liquidations"),
        )
    )
    # Explode each day only to the cutoffs whose lookback or horizon contains it, to bound fan-out on long histories.
    days_back = datediff(lit(cutoff), "day")
    min_horizons_back = greatest(
        ceil((days_back - LOOKBACK_DAYS) / HORIZON_DAYS), lit(0)
    )
    return (
        daily_activity.withColumn(
            "horizons_back",
            explode(sequence(min_horizons_back, ceil(days_back / HORIZON_DAYS))),
        )
        .withColumn("age", days_back - col("horizons_back") * HORIZON_DAYS)
        .groupBy("horizons_back", "account")
        .agg(
            expr("sum(trades) FILTER (WHERE age > 0) AS recent_trades"),
            expr("min(age) > 0 AS churned"),
            *(
                expr(f"log1p({agg_expr} FILTER (WHERE age > 0)) AS {name}")
                for name, agg_expr in FEATURES.items()
            ),
        )
        .filter("recent_trades > 0")
    )


def predict_churn(trades: DataFrame, cutoff: date) -> DataFrame:
    """Train on earlier cutoffs and return the label and churn probability of accounts recently active at `cutoff`."""
    examples = materialize(build_churn_examples(trades, cutoff))
    test_df = examples.filter("horizons_back = 0")
    train_df = examples.filter("horizons_back > 0")
    predictions = with_probability(test_df, train_df, list(FEATURES), "churned")
    return predictions.select("account", "recent_trades", "churned", "probability")


def trader_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 4, 1)
) -> DataFrame:
    """Predict the probability that each account active in the 60 days before `cutoff` makes no trade in the next 30."""
    trades = TRADES.read(
        spark, data_dir, "account", "ts", "order_type", **NOTIONAL_INPUTS
    )
    predictions = predict_churn(trades, cutoff)
    report_quality(predictions, "churned")
    return predictions
