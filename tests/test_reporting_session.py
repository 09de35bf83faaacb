"""Test that jobs run on warehouse tables match their reference SQL run on the raw feeds."""

import shutil
from dataclasses import replace

import pytest

from perplake.catalog import discover_batch_jobs
from perplake.cli import main
from perplake.crosscheck import get_job_sql
from perplake.functions.decoding import MICRO_AMOUNT, STRING
from perplake.ingest.entities import TRADE_TABLE
from perplake.ingest.warehouse import (
    MissingTableError,
    backfill_all_tables,
    create_reporting_session,
    sync_configured_tables,
)
from perplake.plans.activity.fees import fee_share
from perplake.plans.markets.prices import price_candles
from perplake.plans.quality.feeds import cursor_miss_audit
from perplake.sources.feeds import POSITION_VERSIONS, TRADES
from perplake.sources.stored import ColumnNotStoredError
from tests.builders import make_event, collect_sorted_rows
from tests.comparison import assert_table_equal, run_sql

# Together, these jobs cover every warehouse table and every source read pattern.
JOBS = (
    "allocation_overlap",
    "daily_stats",
    "daily_stats_v3",
    "funding_rate_daily",
    "order_slippage",
    "portfolio_with_wallet",
    "position_outcomes",
    "price_candles",
    "reconcile_account_stats",
    "reconcile_trade_feeds",
    "tracking_code_report",
)


@pytest.fixture(scope="module")
def complete(spark, odd_dir, tmp_path_factory) -> str:
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    backfill_all_tables(spark, odd_dir, warehouse)
    sync_configured_tables(spark, odd_dir, warehouse, backfill=True)
    return warehouse


@pytest.fixture(scope="module")
def session(spark, complete):
    return create_reporting_session(spark, complete)


def without(data_dir: str, folder, *excluded_feeds: str) -> str:
    ignore_excluded = shutil.ignore_patterns(
        *(f"{name}.parquet" for name in excluded_feeds)
    )
    return str(shutil.copytree(data_dir, folder / "feeds", ignore=ignore_excluded))


@pytest.mark.parametrize(
    "name", ["cross_margin_leaderboard", "daily_mark_to_market", "order_outcomes"]
)
def test_historical_versions_are_read_from_raw_feeds(session, odd_dir, tmp_path, name):
    job = discover_batch_jobs()[name]
    data_dir = without(odd_dir, tmp_path, "trades", "feed_pages")
    assert_table_equal(job(session, data_dir), run_sql(get_job_sql(job), odd_dir))


def test_cursor_miss_audit_reads_raw_feeds(session, odd_dir):
    assert_table_equal(
        cursor_miss_audit(session, odd_dir),
        run_sql(get_job_sql(cursor_miss_audit), odd_dir),
    )


@pytest.mark.parametrize("feed", [TRADES, POSITION_VERSIONS])
def test_warehouse_reads_use_pushdown_and_column_pruning_without_decoding_or_shuffle(
    session, capsys, feed
):
    feed.read(session, "nowhere", "ts", "asset", "size").filter("asset = 'ETH'").select(
        "size"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(asset,ETH)" in plan
    assert "ReadSchema: struct<asset:string,size:decimal(38,18)>" in plan
    assert not any(operation in plan for operation in ("Exchange", "unhex", "RLIKE"))


def test_session_pins_table_version_without_affecting_other_sessions(
    spark, sync, warehouse, empty_dir
):
    first_trade, second_trade = (
        make_event(str(ts), ts, asset="ETH", fees_paid=ts) for ts in (1, 2)
    )
    sync(TRADE_TABLE, [first_trade])
    earlier_session = create_reporting_session(spark, warehouse)
    sync(TRADE_TABLE, [first_trade, second_trade])
    sessions = (earlier_session, create_reporting_session(spark, warehouse), spark)
    assert [
        collect_sorted_rows(fee_share(spark_session, empty_dir), "fees_paid")
        for spark_session in sessions
    ] == [[(1,)], [(3,)], []]


def test_decodes_raw_columns_and_reports_missing_or_incompatible_columns(
    spark, sync, warehouse
):
    types = {"asset": STRING, "fees_paid": STRING, "price": MICRO_AMOUNT}
    sync(
        replace(TRADE_TABLE, columns=("id", "ts", *types), types=types),
        [make_event("a", 1, asset="ETH", fees_paid=2)],
    )
    session = create_reporting_session(spark, warehouse)
    assert collect_sorted_rows(fee_share(session, "nowhere"), "asset", "fees_paid") == [
        ("ETH", 2)
    ]
    with pytest.raises(
        ColumnNotStoredError, match="trades is stored without price, size;"
    ):
        price_candles(session, "nowhere")


def test_empty_warehouse_raises_missing_table_error(spark, warehouse):
    with pytest.raises(MissingTableError, match="no entity table"):
        create_reporting_session(spark, warehouse)


def test_cli_runs_job_from_warehouse(spark, odd_dir, complete, tmp_path):
    output_path = str(tmp_path / "saved")
    main(
        [
            "run",
            "fee_share",
            "--data-dir",
            "nowhere",
            "--from-warehouse",
            complete,
            "--save",
            output_path,
        ]
    )
    assert_table_equal(
        spark.read.parquet(output_path), run_sql(get_job_sql(fee_share), odd_dir)
    )
