"""Predict which trading days a review would label as reward farming, using a classifier trained on past reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, expr, greatest, lit, log1p

from perplake.functions.amounts import totals
from perplake.functions.periods import utc_day
from perplake.functions.trading import notional
from perplake.operators.joins import resolve_owner, union_by_name
from perplake.plans.models.classifier import report_quality, with_probability
from perplake.plans.surveillance.offsetting import TRADE_COLUMNS, find_mirrored_lots
from perplake.sources.feeds import ACCOUNT_OWNERS, ACCOUNT_REVIEWS, TRADES, TRANSFERS
from perplake.workspace import materialize

OWNER_DAY_KEY = ["account", "day"]
FEATURES = (
    "is_mirrored",
    "mirrored_share",
    "log_trades",
    "volume_surge",
    "trade_surge",
    "round_trip",
    "is_new",
)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the `farming` label from the latest review per owner and day, or null if that review was undecided."""
    label_sql = "CASE max_by(verdict, review_id) WHEN 'farming' THEN true WHEN 'cleared' THEN false END AS farming"
    return reviews.groupBy("account", utc_day("ts").alias("day")).agg(expr(label_sql))


def build_farming_features(
    trades: DataFrame, transfers: DataFrame, owners: DataFrame
) -> DataFrame:
    """Compute the `FEATURES` for each owner and trading day, using only that day and the owner's earlier history."""
    mirrored_lots = find_mirrored_lots(trades).withColumnRenamed("lots", "mirrored")
    direction_exprs = ("int(size > 0) AS deposits", "int(size < 0) AS withdrawals")
    transfer_flags = resolve_owner(transfers, owners).selectExpr(
        "account", "ts", *direction_exprs
    )
    daily_activity = (
        union_by_name(
            [
                trades.withColumns({"trades": lit(1), "volume": notional()}),
                mirrored_lots,
                transfer_flags,
            ]
        )
        .filter("account IS NOT NULL")
        .groupBy("account", utc_day("ts").alias("day"))
        .agg(*totals("trades", "volume", "mirrored", "deposits", "withdrawals"))
        .filter("trades > 0")
    )
    history_window = (
        Window.partitionBy("account")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    surge_features = {
        f"{name}_surge": greatest(
            log1p(column) - avg(log1p(column)).over(history_window), lit(0.0)
        )
        for name, column in (("volume", "volume"), ("trade", "trades"))
    }
    base_features = {
        "is_mirrored": expr("double(mirrored > 0)"),
        "mirrored_share": expr("mirrored / trades"),
        "log_trades": log1p("trades"),
        "round_trip": expr("double(deposits > 0 AND withdrawals > 0)"),
        "is_new": (count("*").over(history_window) == 0).cast("double"),
    }
    return daily_activity.withColumns(base_features | surge_features)


def farming_risk_model(
    spark: SparkSession, data_dir: str, first_day: date = date(2023, 2, 1)
) -> DataFrame:
    """Predict the probability of a farming verdict for each owner's trading days on or after `first_day`.

    The model is trained only on reviewed days before `first_day`. For scored days that also have a review, `farming`
    holds the verdict, and evaluation metrics on those days are logged. Reviews are biased towards suspicious days, so
    use the probability to prioritize reviews rather than to estimate the number of farmers.
    """
    trades = materialize(TRADES.read(spark, data_dir, *TRADE_COLUMNS, "price"))
    transfers = TRANSFERS.read(spark, data_dir, "account", "ts", "size")
    features = build_farming_features(
        trades, transfers, ACCOUNT_OWNERS.read(spark, data_dir)
    )
    df = materialize(
        features.join(
            get_latest_verdicts(ACCOUNT_REVIEWS.raw(spark, data_dir)),
            OWNER_DAY_KEY,
            "left",
        )
    )
    train_df = df.filter((col("day") < first_day) & col("farming").isNotNull())
    predictions = with_probability(
        df.filter(col("day") >= first_day), train_df, FEATURES, "farming"
    )
    report_quality(predictions.filter("farming IS NOT NULL"), "farming")
    return predictions.select(
        *OWNER_DAY_KEY, "trades", "volume", "mirrored", "farming", "probability"
    )
