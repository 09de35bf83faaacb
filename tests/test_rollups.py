from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest

from perplake.crosscheck import get_job_sql
from perplake.functions.periods import DAY
from perplake.ingest.entities import ORDER_TABLE, TRADE_TABLE, TRANSFER_TABLE
from perplake.ingest.repair import repair_warehouse
from perplake.ingest.rollups import KeptRollup, Rollup
from perplake.ingest.warehouse import MissingTableError, backfill_all_tables
from perplake.plans.activity.fees import fee_share, tracking_code_report
from perplake.plans.activity.volume import trailing_volume
from perplake.plans.markets.pnl import market_pnl
from perplake.plans.rolled_up_reports import (
    DAILY_TRADE_ROLLUP,
    DAILY_TRANSFER_ROLLUP,
    open_rollups,
    report_from_rollups,
    rolled_up_reports,
)
from perplake.sinks import stored_table
from perplake.sources.feeds import CHAIN_BLOCKS
from tests.builders import make_event, read_csv_report, collect_sorted_rows, stopping_at
from tests.comparison import assert_table_equal, run_sql
from tests.measuring import measured
from tests.odd_exchange import generate_edge_case_feeds

FEES_ROLLUP = Rollup(
    "fees", "trades", keys={"asset": "asset"}, sums={"trades": "1", "fees": "fees_paid"}
)


def trade(id_prefix: str, ts: int) -> dict:
    return make_event(
        f"{id_prefix}{ts}",
        ts,
        asset=("ETH", "BTC", None)[ts % 3],
        fees_paid=ts * Decimal("1E-18") or None,
    )


@pytest.fixture
def kept(spark, warehouse):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "200")
    yield lambda rollup=FEES_ROLLUP: KeptRollup(
        rollup, TRADE_TABLE.open(spark, warehouse)
    )
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_rollup_reflects_all_table_changes_before_and_after_refresh(
    spark, feeds, warehouse, sync, stored, kept, monkeypatch
):
    def assert_rollup_matches_table() -> None:
        fees_by_asset = defaultdict(list)
        for asset, fees_paid in stored(TRADE_TABLE, "asset", "fees_paid"):
            fees_by_asset[asset].append(fees_paid or 0)
        expected = [
            (asset, len(fees), sum(fees)) for asset, fees in fees_by_asset.items()
        ]
        assert collect_sorted_rows(kept().read()) == expected
        kept().refresh()
        assert collect_sorted_rows(kept().read()) == expected

    def repair_trades(rows: list[dict]) -> None:
        repair_warehouse(
            spark,
            feeds(trades=rows),
            warehouse,
            drop_withdrawn=True,
            entities=[TRADE_TABLE],
        )

    monkeypatch.setattr(stored_table, "MAX_SMALL_CHANGES", 2)
    history = [trade("t", ts) for ts in range(0, 7 * DAY, 1_001)]
    late_rows = [trade("late", ts) for ts in (5, DAY)]
    assert_rollup_matches_table()
    sync(TRADE_TABLE, history[:500], backfill=True)
    assert_rollup_matches_table()
    sync(TRADE_TABLE, history)
    assert_rollup_matches_table()
    for rows in (history + late_rows[:1], history + late_rows, history[1:] + late_rows):
        repair_trades(rows)
        assert_rollup_matches_table()
    sync(TRADE_TABLE, [], backfill=True)
    assert_rollup_matches_table()


def test_reads_only_new_files_even_after_interrupted_refresh(spark, sync, kept):
    history = [trade("t", ts) for ts in range(4_000)]
    sync(TRADE_TABLE, history, backfill=True)
    assert [kept().refresh(), kept().refresh()] == [4_000, 0]
    sync(TRADE_TABLE, [trade("t", 9_000)])
    with stopping_at(1):
        kept().refresh()
    with measured(spark) as metrics:
        assert sum(row.trades for row in kept().read().collect()) == 4_001
        assert kept().refresh() == 1
    assert metrics.rows_read < len(history) / 20


def test_definition_change_invalidates_rollup_and_reader_pins_table_version(
    spark, warehouse, sync, kept
):
    sync(TRADE_TABLE, [trade("t", 3)], backfill=True)
    earlier_snapshot = TRADE_TABLE.open(spark, warehouse)
    sync(TRADE_TABLE, [trade("t", 6)])
    kept().refresh()
    assert collect_sorted_rows(
        KeptRollup(FEES_ROLLUP, earlier_snapshot).read(), "asset", "trades"
    ) == [("ETH", 1)]
    changed_rollup = replace(FEES_ROLLUP, sums={"trades": "ts"})
    assert collect_sorted_rows(kept(changed_rollup).read()) == [("ETH", 9)]
    assert kept(changed_rollup).refresh() == 2
    assert collect_sorted_rows(kept(changed_rollup).read()) == [("ETH", 9)]


def test_rejects_mutable_and_missing_tables(spark, empty_dir, warehouse):
    with pytest.raises(ValueError, match="revised"):
        KeptRollup(FEES_ROLLUP, ORDER_TABLE.open(spark, warehouse))
    with pytest.raises(MissingTableError, match="trades, transfers"):
        report_from_rollups(spark, empty_dir, warehouse)


def test_rollup_reports_match_reference_sql_after_late_rows_are_repaired(
    spark, odd_dir, feeds, warehouse, tmp_path
):
    entities = (TRADE_TABLE, TRANSFER_TABLE)
    partial_data_dir = feeds(
        **{name: rows[::2] for name, rows in generate_edge_case_feeds(seed=1).items()}
    )
    backfill_all_tables(spark, partial_data_dir, warehouse, entities=entities)
    report_from_rollups(spark, partial_data_dir, warehouse, str(tmp_path / "site"))
    repair_warehouse(spark, odd_dir, warehouse, entities=entities)
    result_df = report_from_rollups(spark, odd_dir, warehouse, str(tmp_path / "site"))
    row_counts = dict(result_df.groupBy("report").count().collect())

    rollup_dfs = [
        rollup.read()
        for rollup in open_rollups(
            spark, warehouse, (DAILY_TRADE_ROLLUP, DAILY_TRANSFER_ROLLUP)
        )
    ]
    assert all("/rollups/" in file for df in rollup_dfs for file in df.inputFiles())
    reports = rolled_up_reports(CHAIN_BLOCKS.raw(spark, odd_dir), *rollup_dfs)
    for job in (market_pnl, fee_share, tracking_code_report, trailing_volume):
        name, expected = job.__name__, run_sql(get_job_sql(job), odd_dir)
        assert_table_equal(reports[name], expected)
        assert (
            row_counts[name]
            == len(read_csv_report(tmp_path / "site" / name))
            == len(expected)
        )
