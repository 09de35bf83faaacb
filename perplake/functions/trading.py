"""Trading metrics shared by multiple jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, lit, when

from perplake.functions.decoding import AMOUNT_AS_DOUBLE

# Encodings for a trade's size and price when only the notional is needed. Decoding directly to double is much cheaper.
NOTIONAL_INPUTS = {"size": AMOUNT_AS_DOUBLE, "price": AMOUNT_AS_DOUBLE}

# Competition rules, in dollars: each tier's exclusive volume threshold, and the minimum capital used to compute returns.
GOLD_VOLUME_THRESHOLD = 250_000
SILVER_VOLUME_THRESHOLD = 50_000
CAPITAL_FLOOR = 500


def notional(size: str = "size", price: str = "price") -> Column:
    """Return the absolute notional value of a trade. Volume is the sum of these values."""
    return expr(f"abs(double({size}) * double({price}))")


def volume_tier(volume: str) -> Column:
    volume_col = col(volume)
    return (
        when(volume_col > GOLD_VOLUME_THRESHOLD, "gold")
        .when(volume_col > SILVER_VOLUME_THRESHOLD, "silver")
        .otherwise("bronze")
    )


def floored_return(
    pnl: Column, capital: Column, capital_floor: int = CAPITAL_FLOOR
) -> Column:
    """Return PnL as a fraction of capital. The floor keeps a lucky trade on very little capital from ranking first."""
    return pnl.cast("double") / greatest(
        capital.cast("double"), lit(float(capital_floor))
    )
