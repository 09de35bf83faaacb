"""Full-history reports built from incrementally maintained daily rollups of the warehouse tables.

The market PnL, fee share, front end and volume reports need only a few sums per market and day. Materializing these
lets a scheduled run read only the events stored since the previous run instead of scanning the full trade history.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from perplake.functions.amounts import totals
from perplake.functions.periods import DAY, utc_day
from perplake.ingest.entities import TRADE_TABLE, TRANSFER_TABLE
from perplake.ingest.rollups import KeptRollup, Rollup
from perplake.ingest.warehouse import open_stored_tables
from perplake.operators.joins import union_by_name
from perplake.plans.activity.fees import front_end_subtotals, compute_fee_share_by_asset
from perplake.plans.activity.volume import with_trailing_volume
from perplake.plans.markets.pnl import current_market_pnl
from perplake.session import run_concurrently
from perplake.sinks.reports import write_csv
from perplake.sources.chain import get_latest_market_states
from perplake.sources.feeds import CHAIN_BLOCKS
from perplake.workspace import materialize, resolve_run_folder

MARKET_DAY_KEYS = {"asset": "asset", "day_ts": f"ts - pmod(ts, {DAY})"}
DAILY_TRADE_ROLLUP = Rollup(
    "trade_days",
    TRADE_TABLE.table,
    keys={**MARKET_DAY_KEYS, "tracking_code": "tracking_code"},
    sums={
        "trades": "1",
        "fees_paid": "fees_paid",
        "volume": "abs(double(size) * double(price))",
    },
)
DAILY_TRANSFER_ROLLUP = Rollup(
    "transfer_days", TRANSFER_TABLE.table, keys=MARKET_DAY_KEYS, sums={"size": "size"}
)

# Key columns of each report, which also define the sort order of its output file.
REPORT_KEY_COLUMNS = {
    "market_pnl": ["asset"],
    "fee_share": ["place", "asset"],
    "tracking_code_report": ["level", "day", "tracking_code"],
    "trailing_volume": ["day"],
}
MEASURE_COLUMNS = (
    "trades",
    "fees_paid",
    "net_transfers",
    "net_pnl",
    "fees_paid_pct",
    "volume",
    "volume_trailing",
)


def open_rollups(
    spark: SparkSession, warehouse: str, rollups: Sequence[Rollup]
) -> list[KeptRollup]:
    """Open the rollups over the current state of the warehouse tables. Raise an error listing any missing tables."""
    return list(
        map(
            KeptRollup,
            rollups,
            open_stored_tables(spark, warehouse, *(rollup.table for rollup in rollups)),
        )
    )


def rolled_up_reports(
    blocks: DataFrame,
    daily_trades: DataFrame,
    daily_transfers: DataFrame,
    trailing_days: int = 7,
) -> dict[str, DataFrame]:
    """Build the reports from the daily trade and transfer rollups, keyed by the name of the equivalent job."""
    dated_trades = daily_trades.withColumn("day", utc_day("day_ts"))
    return {
        "market_pnl": current_market_pnl(
            get_latest_market_states(blocks, "market_debt"),
            daily_transfers,
            daily_trades,
        ),
        "fee_share": compute_fee_share_by_asset(daily_trades),
        "tracking_code_report": front_end_subtotals(
            dated_trades.filter("tracking_code IS NOT NULL")
        ),
        "trailing_volume": with_trailing_volume(
            dated_trades.groupBy("day").agg(*totals("volume")), trailing_days
        ),
    }


def report_from_rollups(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    output_dir: str | None = None,
    trailing_days: int = 7,
) -> DataFrame:
    """Write the market PnL, fee share, front end and trailing volume reports as CSV, reading only new events.

    The daily rollups stored alongside the trade and transfer tables are refreshed first. Returns the union of all four
    reports, with each row identified by `report` and `subject`. `data_dir` only needs to contain the block headers.
    """
    rollups = open_rollups(
        spark, warehouse, (DAILY_TRADE_ROLLUP, DAILY_TRANSFER_ROLLUP)
    )
    run_concurrently(
        spark,
        {materialized.rollup.name: materialized.refresh for materialized in rollups},
    )
    reports = rolled_up_reports(
        CHAIN_BLOCKS.raw(spark, data_dir),
        *(materialized.read() for materialized in rollups),
        trailing_days,
    )
    run_folder = resolve_run_folder(spark, "rolled-up-reports", output_dir)

    def publish(name: str) -> DataFrame:
        report = materialize(reports[name])
        write_csv(report.orderBy(*REPORT_KEY_COLUMNS[name]), f"{run_folder}/{name}")
        return report.withColumns(
            {"report": lit(name), "subject": concat_ws("/", *REPORT_KEY_COLUMNS[name])}
        )

    published = run_concurrently(
        spark, {name: partial(publish, name) for name in reports}
    )
    return union_by_name(published.values()).select(
        "report", "subject", *MEASURE_COLUMNS
    )
