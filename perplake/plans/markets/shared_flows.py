"""Pre-aggregate transfers and trades in a single scan shared by both market PnL reports.

The reports only sum a market's events up to each debt sample, so events between samples can be aggregated in advance.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    broadcast,
    col,
    collect_set,
    count_if,
    expr,
)

from perplake.functions.amounts import totals
from perplake.functions.periods import DAY, floor_to
from perplake.ingest.market_debt import FIRST_DEBT_BLOCK, REFRESH_STEP
from perplake.plans.markets.pnl import (
    FLOW_COLUMNS,
    union_market_flows,
    market_pnl,
    market_pnl_trend,
)
from perplake.session import clone_session
from perplake.sources.feeds import CHAIN_BLOCKS, TRADES, TRANSFERS
from perplake.sources.stored import has_source_override, register_source_override
from perplake.workspace import materialize

FLOW_JOBS = (market_pnl, market_pnl_trend)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate market events, setting `is_disputed` where duplicates have conflicting timestamps."""
    has_ts_conflict = expr(
        "min(ts) < max(ts) OR (min(ts) IS NOT NULL AND any(ts IS NULL)) AS is_disputed"
    )
    grouped_events = events.filter("asset IS NOT NULL").groupBy(
        *events.drop("ts").columns
    )
    return grouped_events.agg(has_ts_conflict, F.min("ts").alias("ts"))


def _aggregate_between_samples(flows: DataFrame, samples: DataFrame) -> DataFrame:
    """Sum `flows` by market, event type and day, splitting days at each timestamp in `samples`.

    Each output row takes the timestamp of its latest event.
    """
    samples_by_day = samples.groupBy(floor_to("ts", DAY).alias("day")).agg(
        collect_set("ts").alias("sampled")
    )
    next_sample = array_min(
        F.filter("sampled", lambda sample_ts: sample_ts >= col("ts"))
    )
    return (
        flows.withColumn("day", floor_to("ts", DAY))
        .join(broadcast(samples_by_day), "day", "left")
        .withColumn("next_sample", next_sample)
        .groupBy("is_trade", "asset", "day", "next_sample")
        .agg(
            F.max("ts").alias("ts"),
            bool_or("is_disputed").alias("is_disputed"),
            *totals(*FLOW_COLUMNS),
        )
        .drop("day", "next_sample")
    )


def get_preaggregated_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return a session that reads pre-aggregated transfers and trades in place of the raw events.

    The session is only valid for `FLOW_JOBS` with their default sample blocks.

    Falls back to `spark` if it already overrides either source, or if an event has conflicting timestamps, because
    such an event counts once in the current PnL but once per timestamp in the trend.
    """
    if has_source_override(spark, TRANSFERS.name) or has_source_override(
        spark, TRADES.name
    ):
        return spark
    session = clone_session(spark, {})
    transfers = _deduplicate_events(
        TRANSFERS.scan(session, data_dir, "asset", "ts", "size")
    )
    trades = _deduplicate_events(
        TRADES.scan(session, data_dir, "asset", "ts", "fees_paid")
    )
    sample_filter = f"block >= {FIRST_DEBT_BLOCK} AND block % {REFRESH_STEP} = {FIRST_DEBT_BLOCK % REFRESH_STEP}"
    samples = CHAIN_BLOCKS.raw(session, data_dir).filter(sample_filter)
    aggregated = _aggregate_between_samples(
        union_market_flows(transfers, trades), samples
    )
    observation = Observation()
    flow_totals = materialize(
        aggregated.observe(observation, count_if("is_disputed").alias("disputed"))
    )
    if observation.get["disputed"]:
        return spark
    events = flow_totals.selectExpr(
        "NULL AS id", "is_trade", "asset", "ts", "net_transfers AS size", "fees_paid"
    )
    register_source_override(TRANSFERS.name, events.filter("NOT is_trade"))
    register_source_override(TRADES.name, events.filter("is_trade"))
    return session
