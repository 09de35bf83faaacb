"""Liquidation risk prediction for newly opened positions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, ln, max_by, min_by, struct

from perplake.functions.periods import start_of_day_ts
from perplake.functions.trading import NOTIONAL_INPUTS, notional
from perplake.plans.models.classifier import report_quality, with_probability
from perplake.sources.feeds import POSITION_VERSIONS, TRADES
from perplake.workspace import materialize

FEATURES = ("log_leverage", "log_margin", "is_long", "market_log_odds")
# Prior weight, in positions, used to smooth each market's liquidation rate towards the global rate.
PRIOR_POSITIONS = 50


def build_closed_position_examples(versions: DataFrame, trades: DataFrame) -> DataFrame:
    """Build labelled examples of closed positions, with features from only their first version and opening trade."""
    positions = (
        versions.groupBy("id")
        .agg(
            *(
                max_by(name, "block").alias(name)
                for name in ("is_open", "is_liquidated", "open_ts", "close_ts")
            ),
            *(
                min_by(name, "block").alias(name)
                for name in ("asset", "initial_margin")
            ),
        )
        .filter("NOT is_open AND is_liquidated IS NOT NULL AND open_ts IS NOT NULL")
    )
    first_trades = trades.groupBy(col("position_id").alias("id")).agg(
        F.min(struct("ts", "id", "size", "price")).alias("first")
    )
    opening_trade = expr("if(first.ts <= open_ts, first, NULL)")
    joined = positions.join(first_trades, "id", "left").withColumn(
        "first", opening_trade
    )
    return joined.select(
        "id",
        "open_ts",
        "close_ts",
        "asset",
        col("is_liquidated").alias("liquidated"),
        (ln(notional("first.size", "first.price")) - ln("initial_margin")).alias(
            "log_leverage"
        ),
        ln("initial_margin").alias("log_margin"),
        expr("double(first.size > 0) AS is_long"),
    )


def _compute_market_log_odds(train_df: DataFrame) -> DataFrame:
    global_window = Window.partitionBy()
    market_counts = train_df.groupBy("asset").agg(
        count_if("liquidated").alias("lost"), count("*").alias("closed")
    )
    global_rate = F.sum("lost").over(global_window) / F.sum("closed").over(
        global_window
    )
    smoothed_rate = (col("lost") + PRIOR_POSITIONS * global_rate) / (
        col("closed") + PRIOR_POSITIONS
    )
    return market_counts.select(
        "asset", (ln(smoothed_rate) - ln(1 - smoothed_rate)).alias("market_log_odds")
    )


def predict_liquidations(
    versions: DataFrame, trades: DataFrame, cutoff: date
) -> DataFrame:
    """Return the label and liquidation probability of closed positions opened on or after `cutoff`.

    The model is trained on positions that were opened and closed before `cutoff`.
    """
    examples = materialize(build_closed_position_examples(versions, trades))
    is_train = (col("open_ts") < start_of_day_ts(cutoff)) & (
        col("close_ts") < start_of_day_ts(cutoff)
    )
    examples = materialize(
        examples.join(
            _compute_market_log_odds(examples.filter(is_train)), "asset", "left"
        )
    )
    test_df = examples.filter(col("open_ts") >= start_of_day_ts(cutoff))
    predictions = with_probability(
        test_df, examples.filter(is_train), FEATURES, "liquidated"
    )
    return predictions.select("id", "open_ts", "liquidated", "probability")


def liquidation_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 2, 1)
) -> DataFrame:
    """Train on positions closed before `cutoff` and predict liquidation risk for closed positions opened since."""
    columns = (
        "is_open",
        "is_liquidated",
        "open_ts",
        "close_ts",
        "asset",
        "initial_margin",
    )
    trades = TRADES.scan(spark, data_dir, "position_id", "ts", **NOTIONAL_INPUTS)
    predictions = predict_liquidations(
        POSITION_VERSIONS.scan(spark, data_dir, *columns), trades, cutoff
    )
    report_quality(predictions, "liquidated")
    return predictions
