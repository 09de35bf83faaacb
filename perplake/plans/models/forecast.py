"""One-day-ahead volume forecasts per market."""

import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expm1,
    expr,
    greatest,
    lead,
    lit,
    log1p,
    weekday,
)

from perplake.functions.amounts import total
from perplake.functions.periods import utc_day
from perplake.functions.trading import NOTIONAL_INPUTS, notional
from perplake.sources.feeds import TRADES
from perplake.workspace import materialize

logger = logging.getLogger(__name__)


def build_daily_market_volume(trades: DataFrame) -> DataFrame:
    """Return each market's zero-filled daily `volume` since its first trade, excluding the incomplete latest day."""
    daily_volume = materialize(
        trades.filter("asset IS NOT NULL")
        .groupBy("asset", utc_day("ts").alias("traded_on"))
        .agg(total(notional()).alias("volume"))
    )
    next_day = lead("traded_on").over(Window.partitionBy("asset").orderBy("traded_on"))
    return (
        daily_volume.withColumn("next_day", next_day)
        .withColumn("last_day", daily_volume.agg(F.max("traded_on")).scalar())
        .filter("traded_on < last_day")
        .selectExpr(
            "*", "explode(sequence(traded_on, coalesce(next_day, last_day) - 1)) AS day"
        )
        .selectExpr("asset", "day", "if(day = traded_on, volume, 0) AS volume")
    )


def _with_lag_features(daily_volume: DataFrame) -> DataFrame:
    """Add log-volume features from prior days only: the 28-day moving average (`level`) and deviations from it."""
    asset_window = Window.partitionBy("asset").orderBy("day")
    log_volume = log1p("volume")

    def trailing_mean(num_days: int) -> Column:
        return avg(log_volume).over(asset_window.rowsBetween(-num_days, -1))

    deviations = [
        trailing_mean(num_days) - trailing_mean(28) for num_days in (1, 7, 84)
    ]
    is_weekend = (weekday("day") >= 5).cast("double")
    return daily_volume.withColumns(
        {
            "yesterday": trailing_mean(1),
            "level": trailing_mean(28),
            "signals": array(trailing_mean(28), *deviations, is_weekend),
        }
    ).filter("level IS NOT NULL")


def forecast_volume(daily_volume: DataFrame, first_day: date) -> DataFrame:
    """Forecast volume from `first_day` onwards with a single regression for all markets, trained on earlier days.

    The target is the deviation from the moving average, so without training data the forecast is that average.
    """
    examples = materialize(_with_lag_features(daily_volume)).withColumn(
        "features", array_to_vector(col("signals"))
    )
    train_df = examples.filter(col("day") < first_day)
    test_df = examples.filter(col("day") >= first_day)
    if train_df.isEmpty():
        logger.warning(
            "there is no day before %s to learn from, so each forecast is the usual level",
            first_day,
        )
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        labelled_df = train_df.withColumn("label", log1p("volume") - col("level"))
        predictions = (
            LinearRegression(solver="normal", regParam=0.05)
            .fit(labelled_df)
            .transform(test_df)
        )
    forecast = expm1(greatest(col("level") + col("prediction"), lit(0.0)))
    return predictions.select(
        "asset",
        "day",
        "volume",
        forecast.alias("forecast"),
        expm1("yesterday").alias("naive"),
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2023, 3, 1)
) -> DataFrame:
    """Return each market's actual and forecast daily volume from `first_day` onwards.

    Logs the root mean squared log error (RMSLE) of the forecast and of a naive previous-day baseline.
    """
    forecasts = forecast_volume(
        build_daily_market_volume(
            TRADES.read(spark, data_dir, "asset", "ts", **NOTIONAL_INPUTS)
        ),
        first_day,
    )
    rmsle_exprs = (
        expr(f"sqrt(avg(pow(log1p({pred_col}) - log1p(volume), 2)))")
        for pred_col in ("forecast", "naive")
    )
    logger.info(
        "log error of the forecast: %s; of the previous day's volume: %s",
        *forecasts.agg(*rmsle_exprs).first(),
    )
    return forecasts.drop("naive")
