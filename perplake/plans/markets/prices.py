"""Hourly OHLC price candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, try_divide

from perplake.functions.decoding import AMOUNT_AS_DOUBLE
from perplake.functions.periods import HOUR, floor_to
from perplake.functions.trading import notional
from perplake.sources.feeds import TRADES


def build_candles(trades: DataFrame) -> DataFrame:
    """Build one candle per asset and hour, breaking timestamp ties by trade id."""
    sort_key = struct("ts", "id", "price")
    return (
        trades.dropna(subset=["asset", "price", "size"])
        .groupBy("asset", floor_to("ts", HOUR).alias("hour_ts"))
        .agg(
            F.min(sort_key)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(sort_key)["price"].alias("close_price"),
            count("*").alias("trades"),
            F.sum(notional()).alias("volume"),
            try_divide(F.sum(notional()), expr("sum(abs(double(size)))")).alias("vwap"),
        )
    )


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OHLC prices, volume and volume-weighted average price (VWAP) for each market and hour with trades."""
    return build_candles(
        TRADES.read(spark, data_dir, "asset", "ts", "price", size=AMOUNT_AS_DOUBLE)
    )
