"""Market, fee and volume reports built from warehouse tables.

The tables are already typed and deduplicated by id, so these reports need no decoding or shuffle by id. They also work
for tables that were loaded from a remote source and have no landed feed.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from perplake.ingest.entities import TRADE_TABLE, TRANSFER_TABLE
from perplake.ingest.market_debt import DEBT_TABLE
from perplake.ingest.warehouse import read_stored_tables
from perplake.operators.joins import union_by_name
from perplake.plans.activity.fees import compute_fee_share_by_asset
from perplake.plans.activity.volume import sum_trailing_volume
from perplake.plans.markets.pnl import (
    FLOW_COLUMNS,
    current_market_pnl,
    market_pnl_at_samples,
)
from perplake.session import run_concurrently
from perplake.sinks.reports import write_csv
from perplake.sources.chain import get_latest_market_states
from perplake.sources.feeds import CHAIN_BLOCKS
from perplake.workspace import materialize, resolve_run_folder

# Report name -> (key columns, output sort columns).
REPORT_LAYOUTS = {
    "market_pnl": (["asset"], ["asset"]),
    "market_pnl_trend": (["block", "asset"], ["asset", "ts", "block"]),
    "fee_share": (["asset"], ["place"]),
    "trailing_volume": (["day"], ["day"]),
}
PROFIT_METRICS = (
    "market_debt",
    *FLOW_COLUMNS,
    "net_pnl",
    "staker_pnl",
    "total_net_pnl",
)
METRICS = (*PROFIT_METRICS, "fees_paid_pct", "volume", "volume_trailing")


def stored_reports(
    blocks: DataFrame, warehouse: str, trailing_days: int = 7
) -> dict[str, DataFrame]:
    """Return the reports by name, each matching the output of the job with the same name.

    Only the latest market debt is read from the landed `blocks`.
    """
    table_names = (TRADE_TABLE.table, TRANSFER_TABLE.table, DEBT_TABLE)
    trades, transfers, debt_samples = read_stored_tables(
        blocks.sparkSession, warehouse, *table_names
    )
    return {
        "market_pnl": current_market_pnl(
            get_latest_market_states(blocks, "market_debt"), transfers, trades
        ),
        "market_pnl_trend": market_pnl_at_samples(debt_samples, transfers, trades),
        "fee_share": compute_fee_share_by_asset(trades),
        "trailing_volume": sum_trailing_volume(trades, trailing_days),
    }


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    labeled_reports = (
        df.withColumns(
            {"report": lit(name), "subject": concat_ws("-", *REPORT_LAYOUTS[name][0])}
        )
        for name, df in reports.items()
    )
    return union_by_name(labeled_reports).select("report", "subject", *METRICS)


def write_warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    output_dir: str | None = None,
    trailing_days: int = 7,
) -> DataFrame:
    """Build the market PnL, fee share and trailing volume reports from warehouse tables and write them as CSV.

    Returns the union of all four reports, keyed by `report` and `subject`. `data_dir` only needs to contain the block
    headers. No table is modified, and nothing is written if a table is missing.
    """
    reports = stored_reports(
        CHAIN_BLOCKS.raw(spark, data_dir), warehouse, trailing_days
    )
    report_dir = resolve_run_folder(spark, "stored-reports", output_dir)

    def write_report(name: str) -> DataFrame:
        report = materialize(reports[name])
        write_csv(report.orderBy(*REPORT_LAYOUTS[name][1]), f"{report_dir}/{name}")
        return report

    return _union_reports(
        run_concurrently(spark, {name: partial(write_report, name) for name in reports})
    )
