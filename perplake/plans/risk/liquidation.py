"""Liquidation price calculation.

A position can be liquidated at the price where its margin no longer covers the premium, the keeper fee and the staker
buffer. The keeper fee has a floor and a cap, so the remaining margin is piecewise linear in price, with three segments.
It can change sign only at the root of a segment, so no iterative search is needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    rint,
    struct,
    transform,
    try_divide,
    when,
)

from perplake.functions.decoding import AMOUNT_AS_DOUBLE
from perplake.sources.chain import get_latest_market_settings, read_position_details
from perplake.sources.feeds import CHAIN_BLOCKS

# Price grid: 500 steps on either side of the contract's estimate, each 0.01% of the estimate.
GRID_STEPS = 500
STEPS_PER_ESTIMATE = 10_000
# Solved prices are bounded by 0 and this multiple of the last price.
PRICE_SEARCH_FACTOR = 1_000

POSITION_INPUTS = dict.fromkeys(
    ("margin", "last_price", "accrued_funding"), AMOUNT_AS_DOUBLE
)

# Struct column holding the margin formula's inputs as doubles; null if any input is missing.
MODEL_COLUMN = "model"


def _with_model(positions: DataFrame, settings: DataFrame) -> DataFrame:
    """Return open positions with `MODEL_COLUMN`. `settings` holds one block's markets, so it is safe to broadcast."""
    setting_columns = settings.drop("market_key").columns
    market_settings = settings.selectExpr(
        "market_key", *(f"double({name}) AS {name}" for name in setting_columns)
    )
    input_columns = ["size", *POSITION_INPUTS, *setting_columns]
    has_valid_inputs = expr(
        " AND ".join(
            [*(f"{name} IS NOT NULL" for name in input_columns), "skew_scale != 0"]
        )
    )
    model = struct(*(expr(f"double({name}) AS {name}") for name in input_columns))
    joined = positions.filter("size != 0").join(
        broadcast(market_settings), "market_key", "left"
    )
    return joined.withColumn(MODEL_COLUMN, when(has_valid_inputs, model))


def _remaining_margin(price: Column) -> Column:
    """Return the margin remaining at `price` after liquidation costs."""
    m = col(MODEL_COLUMN)
    notional = price * F.abs(m.size)
    premium = m.size * m.size / m.skew_scale * price * m.liquidation_premium_multiplier
    keeper_fee = least(
        greatest(notional * m.liquidation_fee_ratio, m.min_keeper_fee), m.max_keeper_fee
    )
    staker_buffer = notional * m.liquidation_buffer_ratio
    return (
        m.margin
        + m.accrued_funding
        + (price - m.last_price) * m.size
        - premium
        - keeper_fee
        - staker_buffer
    )


def _roots() -> list[Column]:
    """Return the prices where remaining margin is zero with the keeper fee at its floor, unclamped, and at its cap."""
    m = col(MODEL_COLUMN)
    intercept = m.margin + m.accrued_funding - m.last_price * m.size
    premium = m.size * m.size / m.skew_scale * m.liquidation_premium_multiplier
    slope = m.size - premium - F.abs(m.size) * m.liquidation_buffer_ratio
    return [
        try_divide(m.min_keeper_fee - intercept, slope),
        try_divide(-intercept, slope - F.abs(m.size) * m.liquidation_fee_ratio),
        try_divide(m.max_keeper_fee - intercept, slope),
    ]


def grid_liquidation_prices(positions: DataFrame, settings: DataFrame) -> DataFrame:
    """Find the highest grid price that liquidates a long, or the lowest that liquidates a short.

    A range of liquidating prices can only end at a grid boundary or next to a root, so only those steps are evaluated.
    `bracketed` is true if the margin changes sign within the grid; otherwise the price is null or a grid boundary.
    """
    estimate = col("estimate")
    price = col("price")
    root_steps = array(
        *(
            rint((try_divide(root, estimate) - 1) * STEPS_PER_ESTIMATE)
            for root in _roots()
        )
    )
    candidate_steps = (
        f"root_steps[{segment}] + {offset}"
        for segment in range(3)
        for offset in (-1, 0, 1)
    )
    return (
        _with_model(positions, settings)
        .withColumn("estimate", col("liquidation_price").cast("double"))
        .withColumn("root_steps", root_steps)
        .withColumn(
            "step",
            expr(
                f"explode(array(-{GRID_STEPS}, {GRID_STEPS}, {', '.join(candidate_steps)}))"
            ),
        )
        .filter(F.abs("step") <= GRID_STEPS)
        .withColumn("price", estimate * (1 + col("step") / STEPS_PER_ESTIMATE))
        .withColumn("liquidating", when(_remaining_margin(price) < 0, price))
        .groupBy("block", "market", "account", "size", "estimate")
        .agg(
            expr("if(size > 0, max(liquidating), min(liquidating)) AS exact_price"),
            expr(
                "count(liquidating) > 0 AND count(liquidating) < count(*) AS bracketed"
            ),
        )
    )


def liquidation_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the contract's estimate of every position's liquidation price to 0.01%, within 5% either way."""
    input_encodings = POSITION_INPUTS | {"liquidation_price": AMOUNT_AS_DOUBLE}
    positions = read_position_details(
        spark, data_dir, "market_key", "size", **input_encodings
    )
    return grid_liquidation_prices(
        positions, get_latest_market_settings(CHAIN_BLOCKS.raw(spark, data_dir))
    )


def solve_liquidation_prices(positions: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute each position's `solved_price` if its remaining margin changes sign within the price bounds.

    In that case one of the three roots lies on its own segment: the one with the smallest absolute remaining margin.
    """
    zero = lit(0.0)
    price_bound = col(MODEL_COLUMN).last_price * PRICE_SEARCH_FACTOR

    def with_residual(root: Column) -> Column:
        price = least(
            greatest(root, least(zero, price_bound)), greatest(zero, price_bound)
        )
        return struct(
            F.abs(_remaining_margin(price)).alias("miss"), price.alias("price")
        )

    best_root = array_min(transform(array(*_roots()), with_residual)).price
    return (
        _with_model(positions, settings)
        .withColumn(
            "solved",
            coalesce(
                (_remaining_margin(zero) < 0) != (_remaining_margin(price_bound) < 0),
                lit(False),
            ),
        )
        .withColumn("solved_price", when(col("solved"), best_root))
        .select("market", "account", "size", "solved", "solved_price")
    )


def liquidation_price_solved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for each current position's exact liquidation price, independently of the contract's estimate."""
    positions = read_position_details(
        spark, data_dir, "market_key", "size", latest_only=True, **POSITION_INPUTS
    )
    return solve_liquidation_prices(
        positions, get_latest_market_settings(CHAIN_BLOCKS.raw(spark, data_dir))
    )
