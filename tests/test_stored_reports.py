import shutil
from pathlib import Path

import pytest

from perplake.crosscheck import get_job_sql
from perplake.ingest.entities import TRADE_TABLE, TRANSFER_TABLE
from perplake.ingest.warehouse import (
    MissingTableError,
    backfill_all_tables,
    refresh_warehouse,
)
from perplake.plans.activity.fees import fee_share
from perplake.plans.activity.volume import trailing_volume
from perplake.plans.markets.pnl import market_pnl, market_pnl_trend
from perplake.plans.stored_reports import write_warehouse_reports, stored_reports
from perplake.sources.feeds import CHAIN_BLOCKS
from tests.builders import read_csv_report
from tests.comparison import assert_table_equal, run_sql


@pytest.fixture(scope="module")
def complete(spark, odd_dir, tmp_path_factory) -> str:
    """Return the path of a fully loaded warehouse with no missing rows or samples."""
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    refresh_warehouse(spark, odd_dir, warehouse, entities=(TRADE_TABLE, TRANSFER_TABLE))
    return warehouse


@pytest.mark.parametrize(
    "job", [market_pnl, market_pnl_trend, fee_share, trailing_volume]
)
def test_warehouse_report_matches_feed_report_without_decoding_or_shuffling_by_id(
    spark, odd_dir, complete, job, capsys
):
    report_df = stored_reports(CHAIN_BLOCKS.raw(spark, odd_dir), complete)[job.__name__]
    report_df.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(id" not in plan
    assert all(
        "item" in line
        for line in plan.splitlines()
        if "unhex(" in line or "RLIKE(" in line
    )
    assert_table_equal(report_df, run_sql(get_job_sql(job), odd_dir))


def test_reports_do_not_require_event_feeds_or_modify_tables(
    spark, odd_dir, complete, tmp_path
):
    shutil.copy(CHAIN_BLOCKS.path(odd_dir), tmp_path)
    files_before = set(Path(complete).rglob("*"))
    reports_df = write_warehouse_reports(
        spark, str(tmp_path), complete, str(tmp_path / "site")
    )
    row_counts = dict(reports_df.groupBy("report").count().collect())
    assert len(row_counts) == 4
    assert row_counts == {
        name: len(read_csv_report(tmp_path / "site" / name)) for name in row_counts
    }
    assert set(Path(complete).rglob("*")) == files_before


def test_error_lists_missing_tables(spark, empty_dir, warehouse):
    backfill_all_tables(spark, empty_dir, warehouse, entities=[TRADE_TABLE])
    with pytest.raises(MissingTableError, match="no table transfers, market_debt;"):
        write_warehouse_reports(spark, empty_dir, warehouse)
