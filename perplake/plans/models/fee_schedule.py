"""Fee schedules estimated from trades by linear regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from perplake.functions.decoding import AMOUNT_AS_DOUBLE
from perplake.functions.trading import NOTIONAL_INPUTS, notional
from perplake.sources.feeds import TRADES

MIN_TRADES = 10
INPUT_COLUMNS = ("asset", "order_type", "size", "price", "fees_paid")


def fit_fee_schedules(trades: DataFrame) -> DataFrame:
    """Fit fee = flat + rate * notional for each asset and order type with enough trades and varying notionals.

    Least squares needs only a few moments per group, so it runs as a regular aggregation with partial aggregates.
    """
    fits = (
        trades.dropna(subset=list(INPUT_COLUMNS))
        .select(
            "asset",
            "order_type",
            col("fees_paid").cast("double").alias("fee"),
            notional().alias("notional"),
        )
        .groupBy("asset", "order_type")
        .agg(
            count("*").alias("trades"),
            # Allow for floating-point error: equal notionals from different sizes and prices can differ slightly.
            expr("max(notional) > min(notional) * (1 + 1e-15) AS notional_varies"),
            expr("max(fee) > min(fee) AS fee_varies"),
            regr_slope("fee", "notional").alias("rate"),
            regr_intercept("fee", "notional").alias("flat"),
            regr_r2("fee", "notional").alias("r_squared"),
        )
    )
    can_fit = (col("trades") >= MIN_TRADES) & col("notional_varies")
    return fits.select(
        "asset",
        "order_type",
        "trades",
        when(can_fit, col("rate")).alias("rate"),
        when(can_fit, col("flat") + 1000 * col("rate")).alias("fee_at_1000"),
        when(can_fit & col("fee_varies"), col("r_squared")).alias("r_squared"),
    )


def fee_schedule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted fee rate, the fee on a notional of 1000 and R-squared per market and order type."""
    trades = TRADES.read(
        spark,
        data_dir,
        "asset",
        "order_type",
        fees_paid=AMOUNT_AS_DOUBLE,
        **NOTIONAL_INPUTS
    )
    return fit_fee_schedules(trades)
