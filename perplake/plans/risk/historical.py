"""Value at risk (VaR) and expected shortfall of current positions, by historical simulation."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    datediff,
    expr,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
)

from perplake.functions.amounts import safe_divide, totals
from perplake.operators.joins import union_by_name, adaptive_lookup_join
from perplake.plans.positions.valuation import compute_closing_prices
from perplake.sources.feeds import POSITION_VERSIONS, TRADES
from perplake.workspace import materialize

# The loss tail is the worst 1 in this many days (20 gives a 95% confidence level).
TAIL_DAYS = 20
# Target number of daily returns applied per task, counting each once for every account that holds the asset.
MOVES_PER_TASK = 2_000_000
SIZE_COLUMNS = ("positions", "gross_exposure")


def _compute_exposures(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute `exposure` per account and asset at the latest close. Stakers (null account) take the opposite side."""
    latest_closes = materialize(
        closes.groupBy("asset").agg(
            max_by("close", "day").cast("double").alias("close")
        )
    )
    holdings = positions.groupBy("account", "asset").agg(
        count("*").alias("positions"),
        expr("sum(double(size)) AS net"),
        expr("sum(abs(double(size))) AS gross"),
    )
    priced_holdings = adaptive_lookup_join(holdings, latest_closes, ["asset"]).dropna(
        subset="close"
    )
    trader_exposures = priced_holdings.selectExpr(
        "account",
        "asset",
        "positions",
        "gross * close AS gross_exposure",
        "net * close AS exposure",
    )
    staker_exposures = trader_exposures.groupBy("asset").agg(
        *totals(*SIZE_COLUMNS), (-F.sum("exposure")).alias("exposure")
    )
    return union_by_name(
        [
            trader_exposures,
            staker_exposures,
            positions.sparkSession.sql("SELECT 0L AS positions"),
        ]
    )


def _compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Collect each asset's daily returns into `moves`, latest first. All series end on one day, so indexes align."""
    previous_close = lag("close").over(Window.partitionBy("asset").orderBy("day"))
    lagged_closes = closes.withColumn("previous", previous_close).dropna(
        subset="previous"
    )
    dated_return = struct(
        "day", coalesce(safe_divide("close", "previous") - 1, lit(0.0)).alias("move")
    )
    return lagged_closes.groupBy("asset").agg(
        sort_array(collect_list(dated_return), asc=False)["move"].alias("moves")
    )


def _compute_daily_losses(
    exposures: DataFrame, daily_returns: DataFrame, num_days: int
) -> DataFrame:
    """Compute each account's `losses` array of length `num_days`. An asset contributes zero until it has two closes."""
    # Exposures are small until joined to the returns, so fix the partition count to stop AQE from coalescing them.
    num_partitions = max(
        exposures.sparkSession.sparkContext.defaultParallelism,
        ceil(exposures.count() * num_days / MOVES_PER_TASK),
    )
    joined = adaptive_lookup_join(
        exposures.repartition(num_partitions, "account"),
        daily_returns,
        ["asset"],
        spread_by=["account"],
    )
    holdings_sql = (
        "collect_list(struct(exposure, moves)) FILTER (WHERE moves IS NOT NULL)"
    )
    merge_sql = "(losses, held) -> zip_with(losses, held.moves, (loss, move) -> loss - held.exposure * coalesce(move, 0D))"
    # Spark skips this shuffle if the returns were broadcast, since a broadcast join preserves the partitioning.
    by_account = joined.repartition(num_partitions, "account").groupBy("account")
    return by_account.agg(
        expr(
            f"aggregate({holdings_sql}, array_repeat(0D, {num_days}), {merge_sql}) AS losses"
        )
    )


def simulate_losses(
    positions: DataFrame, trades: DataFrame, tail_days: int = TAIL_DAYS
) -> DataFrame:
    """Compute each account's minimum (VaR) and mean (expected shortfall) tail loss over all past daily returns."""
    closes = materialize(compute_closing_prices(trades))
    num_days = closes.agg(datediff(F.max("day"), F.min("day"))).first()[0] or 0
    exposures = materialize(_compute_exposures(positions, closes))
    losses = _compute_daily_losses(
        exposures, materialize(_compute_daily_returns(closes)), num_days
    )
    tail_size = ceil(num_days / tail_days)
    tail_losses = losses.selectExpr(
        "account", f"slice(sort_array(losses, false), 1, {tail_size}) AS worst"
    )
    return (
        union_by_name([exposures, tail_losses])
        .groupBy("account")
        .agg(
            *totals(*SIZE_COLUMNS),
            expr("max(array_min(worst)) AS value_at_risk"),
            expr(
                f"max(try_divide(aggregate(worst, 0D, (sum, loss) -> sum + loss), {tail_size})) AS expected_shortfall"
            ),
        )
    )


def value_at_risk(
    spark: SparkSession, data_dir: str, tail_days: int = TAIL_DAYS
) -> DataFrame:
    """Return one-day VaR and expected shortfall for each trader, and for the stakers under a null account.

    VaR is the loss reached on one day in `tail_days`. Both metrics are null with fewer than two days of prices.
    """
    positions = POSITION_VERSIONS.read(
        spark, data_dir, "account", "asset", "size", "is_open"
    )
    priced_trades = TRADES.scan(spark, data_dir, "asset", "ts", "price").filter(
        "asset IS NOT NULL AND price > 0"
    )
    return simulate_losses(
        positions.filter("is_open").dropna(subset=["account", "size"]),
        materialize(priced_trades),
        tail_days,
    )
