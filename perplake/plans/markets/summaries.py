"""Market state as reported by the on-chain contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_sort, collect_set, struct

from perplake.ingest.market_debt import BACKFILL_STEP, select_sample_blocks
from perplake.operators.reshape import pivot_assets, unpivot_assets
from perplake.sinks.reports import write_csv
from perplake.sources.chain import (
    get_head_block,
    get_latest_global_settings,
    get_latest_market_states,
    explode_market_entries,
    get_market_states,
)
from perplake.sources.feeds import CHAIN_BLOCKS, MARKET_FIELDS
from perplake.workspace import materialize, resolve_run_folder


def flatten_market_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the market summary history into one typed row per block and market entry."""
    return explode_market_entries(CHAIN_BLOCKS.raw(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state and fees of each market, along with the exchange's latest global settings."""
    blocks = CHAIN_BLOCKS.raw(spark, data_dir)
    id_cols = ["market", "market_key"]
    metric_cols = [
        *(name for name in MARKET_FIELDS if name not in ("asset", *id_cols)),
        "taker_fee",
        "maker_fee",
    ]
    return (
        get_latest_market_states(blocks, *id_cols, *metric_cols)
        .withColumn(
            "exchange", get_latest_global_settings(blocks).select(struct("*")).scalar()
        )
        .select("asset", *id_cols, "block", "ts", *metric_cols, "exchange.*")
    )


def market_debt_lookback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    samples: int = 10,
    step: int = BACKFILL_STEP,
) -> DataFrame:
    """Return each market's debt at blocks sampled backwards from the head, or null where a block omits the market.

    Also writes the result to `market_debt_wide` as CSV, pivoted to one column per asset for charting.
    """
    if samples < 0 or step < 1:
        raise ValueError(
            "a lookback needs a number of samples that is not negative, and a positive step"
        )
    blocks = CHAIN_BLOCKS.raw(spark, data_dir)
    end = (get_head_block(blocks) or 0) + step
    debts = materialize(
        get_market_states(
            select_sample_blocks(blocks, end - samples * step, step, end), "market_debt"
        )
    )
    assets = debts.agg(array_sort(collect_set("asset"))).first()[0]
    pivoted = pivot_assets(debts, ["block", "ts"], "market_debt", assets)
    write_csv(
        pivoted.orderBy("ts", "block"),
        f"{resolve_run_folder(spark, 'debt-lookback', output_dir)}/market_debt_wide",
    )
    return (
        unpivot_assets(pivoted, ["block", "ts"], "market_debt", assets)
        if assets
        else debts
    )
