"""Markouts: price moves after a trader's fills. Consistently positive markouts come at the stakers' expense."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from perplake.functions.amounts import net, safe_divide, total
from perplake.functions.periods import DAY, HOUR
from perplake.operators.running import with_latest_value
from perplake.sources.feeds import TRADES
from perplake.workspace import materialize

HORIZON_SECONDS = (300, HOUR, DAY)
BASIS_POINTS = 10_000


def measure_markouts(
    trades: DataFrame, horizons: Sequence[int] = HORIZON_SECONDS
) -> DataFrame:
    """Compute markouts per account and horizon, using the market's last price within `horizon` seconds of each fill.

    Fills with no later trade within the horizon are not counted as `marked`. Prices come from a single sort-based
    as-of join against per-second closing prices, which avoids a range join between fills and subsequent trades.
    """
    valid_trades = materialize(trades.dropna(subset=["asset", "price"]))
    close_prices = valid_trades.groupBy("asset", "ts").agg(
        struct("ts", max_by("price", "id").alias("price")).alias("later")
    )
    horizon = explode(lit(sorted(set(horizons)))).alias("horizon")
    fills = (
        valid_trades.dropna(subset=["account", "size"])
        .select("*", horizon)
        .withColumn("ts", expr("ts + horizon"))
    )
    is_marked = expr("later.ts > ts - horizon")
    marked_size = when(is_marked, col("size").cast("double"))
    markout = marked_size * net("later.price", less=["price"])
    return (
        with_latest_value(fills, close_prices, ["asset"], "later", unique="id")
        .groupBy("account", "horizon")
        .agg(
            count("*").alias("fills"),
            count_if(is_marked).alias("marked"),
            count_if(markout > 0).alias("favourable"),
            total(F.abs(marked_size * col("price"))).alias("volume"),
            total(markout).alias("markout"),
        )
        .withColumn("markout_bps", BASIS_POINTS * safe_divide("markout", "volume"))
    )


def trade_markouts(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZON_SECONDS
) -> DataFrame:
    """Return each trader's markouts at the given horizons (five minutes, one hour and one day by default)."""
    return measure_markouts(
        TRADES.read(spark, data_dir, "account", "asset", "ts", "price", "size"),
        horizons,
    )
