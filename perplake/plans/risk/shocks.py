"""Stress test of current positions against price shocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, count_if, explode, expr, lit

from perplake.functions.amounts import net, sum_by_sign, total
from perplake.sources.chain import get_latest_market_states, read_position_details
from perplake.sources.feeds import CHAIN_BLOCKS

SHOCKS_PCT = (-20, -10, -5, 5, 10, 20)


def apply_price_shocks(
    positions: DataFrame, prices: DataFrame, shocks_pct: Sequence[int]
) -> DataFrame:
    """Aggregate liquidatable positions per market and shock, comparing prices as decimals so exact matches count.

    `prices` holds only one block's markets, so it is broadcast, which avoids join skew from a dominant market.
    """
    scenarios = (
        prices.filter("price IS NOT NULL")
        .select(
            "market_key", "price", explode(lit(list(shocks_pct))).alias("shock_pct")
        )
        .withColumn(
            "shocked", expr("price * CAST((100 + shock_pct) * 0.01 AS decimal(4,2))")
        )
    )
    return (
        positions.filter("size != 0 AND liquidation_price IS NOT NULL")
        .join(broadcast(scenarios), "market_key")
        .withColumn(
            "hit",
            expr(
                "if(size > 0, shocked <= liquidation_price, shocked >= liquidation_price)"
            ),
        )
        .groupBy(
            "market_key",
            "shock_pct",
            expr("double(price) * (1 + shock_pct / 100)").alias("shocked_price"),
        )
        .agg(
            count("*").alias("positions"),
            count_if("hit").alias("positions_hit"),
            *sum_by_sign("if(hit, size, 0)", "size_hit", "short_size_hit"),
            total(expr("if(hit, remaining_margin, 0)")).alias("margin_hit"),
        )
        .withColumn("size_hit", net("size_hit", "short_size_hit"))
        .drop("short_size_hit")
    )


def price_shock_exposure(
    spark: SparkSession, data_dir: str, shocks_pct: Sequence[int] = SHOCKS_PCT
) -> DataFrame:
    """Return the count, size and margin of the positions that would reach liquidation per market and price shock."""
    fields = ("market_key", "size", "liquidation_price", "remaining_margin")
    positions = read_position_details(spark, data_dir, *fields, latest_only=True)
    prices = get_latest_market_states(
        CHAIN_BLOCKS.raw(spark, data_dir), "price", key="market_key"
    )
    return apply_price_shocks(positions, prices, shocks_pct)
