import json
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from perplake.functions.periods import DAY, HOUR
from perplake.ingest.calendar import extend_block_calendar, get_block_range
from perplake.ingest.entities import (
    ORDER_TABLE,
    POSITION_TABLE,
    TRADE_TABLE,
    TRANSFER_TABLE,
    Entity,
)
from perplake.ingest.market_debt import (
    FAILURE_REPORT,
    DebtRunReport,
    debt_coverage,
    extend_market_debt,
    failed_blocks,
    market_debt_backfill,
    open_market_debt,
    sample_market_debt,
)
from perplake.ingest.sync import (
    BadValuesError,
    rebuild_account_stats,
    sync_remote_entity,
)
from perplake.ingest.warehouse import (
    backfill_all_tables,
    refresh_warehouse,
    register_stored_tables,
    sync_configured_tables,
)
from perplake.sinks.files import SharedPath
from perplake.sources.feeds import CHAIN_BLOCKS
from tests.builders import (
    amount,
    to_epoch_seconds,
    encode_row,
    make_event,
    hex_of,
    page,
    read_csv_report,
    collect_sorted_rows,
    stopping_at,
)


def test_refresh_rereads_rows_at_cursor_and_skips_older_rows(sync, stored):
    initial_events = [make_event("old", 5), make_event("edge", 10)]
    sync(TRADE_TABLE, initial_events, backfill=True)
    same_ts_events = [make_event(f"same-{index:04d}", 10) for index in range(1001)]
    feed = [
        *initial_events,
        *same_ts_events,
        make_event("behind", 9),
        make_event("new", 11, size="bad"),
        make_event("new", 11, size="bad"),
    ]

    report = sync(TRADE_TABLE, feed)
    assert (report.rows_written, report.bad_values) == (1003, 1)
    expected = [("edge", 1, "refresh"), ("new", 2, "refresh"), ("old", 1, "load")]
    expected += [(row["id"], 2, "refresh") for row in same_ts_events]
    assert stored(TRADE_TABLE, "id", "first_run", "written_by") == expected

    sync(TRADE_TABLE, feed)
    assert stored(TRADE_TABLE, "id", "first_run", "written_by") == expected


def test_refresh_without_new_rows_is_noop(spark, sync, warehouse):
    sync(TRANSFER_TABLE, [make_event("a", 5)])
    assert sync(TRANSFER_TABLE, [make_event("behind", 4)]).rows_written == 0
    table = TRANSFER_TABLE.open(spark, warehouse)
    assert (table.version.number, table.row_count) == (1, 1)


def test_empty_table_has_no_cursor_and_loads_all_rows(sync, stored):
    sync(TRANSFER_TABLE, [], backfill=True)
    sync(TRANSFER_TABLE, [make_event("a", -5, size=-3)])
    assert stored(TRANSFER_TABLE, "id", "size", "first_run") == [("a", -3, 2)]


def test_order_upsert_replaces_entire_row_across_partitions(sync, stored):
    placed_orders = [
        make_event("a", 0, status="Pending", size=1, market_key="ETH"),
        make_event("b", 5 * DAY, status="Pending"),
    ]
    sync(ORDER_TABLE, placed_orders, backfill=True)
    revised_orders = [
        make_event("a", 9 * DAY, status="Filled", market_key="ETH"),
        make_event("b", DAY, 9 * DAY, status="Filled"),
    ]
    sync(ORDER_TABLE, placed_orders + revised_orders)
    assert stored(ORDER_TABLE, "id", "status", "size", "market_key") == [
        ("a", "Filled", None, hex_of("ETH")),
        ("b", "Pending", None, None),
    ]


@pytest.mark.parametrize("backfill", [True, False])
def test_strict_sync_rejects_bad_values_and_leaves_table_unchanged(
    sync, stored, backfill
):
    sync(TRADE_TABLE, [make_event("good", 1, price=None)], strict=True)
    with pytest.raises(BadValuesError, match="2 values"):
        sync(
            TRADE_TABLE,
            [make_event("bad", 2, price="NaN", asset="0x4")],
            backfill=backfill,
            strict=True,
        )
    assert stored(TRADE_TABLE, "id") == [("good",)]


def test_interrupted_refresh_leaves_rows_and_cursor_unchanged(
    spark, sync, stored, warehouse, monkeypatch
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    feed = [make_event("a", 1), make_event("b", 2)]
    sync(TRANSFER_TABLE, feed[:1])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "write_text", raise_interrupted)
        sync(TRANSFER_TABLE, feed)
    assert (
        stored(TRANSFER_TABLE, "id"),
        TRANSFER_TABLE.open(spark, warehouse).high_water_mark,
    ) == ([("a",)], 1)
    sync(TRANSFER_TABLE, feed)
    assert stored(TRANSFER_TABLE, "id") == [("a",), ("b",)]


def test_refresh_fully_rebuilds_state_tables(sync, stored):
    sync(POSITION_TABLE, [encode_row(id="gone", block=1, ts=9)])
    sync(
        POSITION_TABLE,
        [
            encode_row(id="p", block=1, ts=1, size=4),
            encode_row(id="p", block=2, ts=2, size=None),
        ],
    )
    assert stored(POSITION_TABLE, "id", "ts", "size") == [("p", 2, None)]


def test_account_stats_use_latest_block_even_with_null_or_bad_values(spark, feeds):
    older_version = encode_row(
        id="a",
        account="0xA",
        block=9,
        total_trades=2,
        liquidations=1,
        total_volume=100,
        pnl=5,
    )
    latest_version = encode_row(
        id="a", account="0xA", block=10, total_trades=3, total_volume=250
    ) | {"pnl": "NaN"}
    other_account = encode_row(
        id="b",
        account="0xB",
        block=1,
        total_trades=1,
        liquidations=0,
        total_volume=7,
        pnl=-2,
    )
    stats_df = rebuild_account_stats(
        spark,
        feeds(
            stat_versions=[latest_version, older_version, other_account, latest_version]
        ),
    )
    actual = collect_sorted_rows(
        stats_df, "id", "account", "total_trades", "liquidations", "total_volume", "pnl"
    )
    assert actual == [("a", "0xA", 3, None, 250, None), ("b", "0xB", 1, 0, 7, -2)]


CONFIG = {
    "table": "fees",
    "feed": "trades",
    "cursor": "ts",
    "columns": ["id", "ts", "fees_paid"],
    "types": {"id": "string", "ts": "bigint", "fees_paid": "amount"},
}


def test_syncs_entity_built_from_config(sync, stored):
    entity = Entity.from_config(CONFIG)
    sync(entity, [make_event("a", 1, fees_paid=2)])
    assert stored(entity, *entity.columns) == [("a", 1, 2)]


def test_string_encoded_cursor_is_compared_numerically(sync, stored):
    types = {"id": "string", "size": "integer_text"}
    entity = Entity.from_config(
        CONFIG | {"cursor": "size", "columns": list(types), "types": types}
    )
    sync(entity, [make_event("a", 0, size="9")])
    sync(
        entity,
        [
            make_event("behind", 0, size="8"),
            make_event("b", 0, size="10"),
            make_event("bad", 0, size="soon"),
        ],
    )
    assert stored(entity, "id", "size") == [("a", 9), ("b", 10)]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"columns": ["id", "ts", "price"]}, "no type for price"),
        ({"columns": ["id"]}, "must be stored"),
        ({"cursor": "fees_paid"}, "whole number"),
        ({"types": {"id": "text"}}, "unknown types"),
        ({"fields": {"cost": "feesPaid"}}, "no type for cost"),
        ({"pages": "oldTrades"}, "either a feed"),
    ],
)
def test_invalid_config_is_rejected(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        Entity.from_config(CONFIG | change)


def make_debt_header(block: int, debt: int | None) -> dict:
    return {
        "block": block,
        "ts": block,
        "markets": (
            None if debt is None else [encode_row(asset="ETH", market_debt=debt)]
        ),
    }


def test_table_failure_is_isolated_and_rerun_completes_refresh(
    spark, feeds, warehouse, stored
):
    initial_events = [make_event("a", 1)]
    all_events = [make_event("a", 1), make_event("b", 2)]
    backfill_all_tables(
        spark, feeds(trades=initial_events, transfers=initial_events), warehouse
    )
    rows_by_feed = {
        "trades": all_events,
        "transfers": all_events,
        "chain_blocks": [
            make_debt_header(72_000_000, 1),
            make_debt_header(72_025_000, 2),
        ],
    }
    corrupt_data_dir = feeds(**rows_by_feed)
    Path(corrupt_data_dir, "transfers.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        refresh_warehouse(spark, corrupt_data_dir, warehouse)
    assert (len(stored(TRADE_TABLE)), len(stored(TRANSFER_TABLE))) == (2, 1)

    report = {
        name: metrics
        for name, *metrics in refresh_warehouse(
            spark, feeds(**rows_by_feed), warehouse
        ).collect()
    }
    empty_table_metrics = dict.fromkeys(
        ["futures_orders", "funding_rates", "positions", "stats"], [0, 0, None]
    )
    assert report == {
        "trades": [2, 2, 2],
        "transfers": [1, 2, 2],
        "market_debt": [1, 1, 72_000_000],
        **empty_table_metrics,
    }

    new_session = spark.newSession()
    register_stored_tables(new_session, warehouse)
    assert collect_sorted_rows(
        new_session.sql("SELECT id FROM trades JOIN transfers USING (id)")
    ) == [("a",), ("b",)]


def test_debt_is_sampled_at_step_intervals_without_overwriting_stored_blocks(
    spark, feeds, warehouse, caplog
):
    backfill_data_dir = feeds(
        chain_blocks=[
            make_debt_header(block, 1) for block in (0, 100, 150, 200, 300, 350)
        ]
    )
    backfilled_df = market_debt_backfill(
        spark, backfill_data_dir, warehouse, start=100, step=100
    )
    assert collect_sorted_rows(backfilled_df, "id") == [("100-ETH",), ("200-ETH",)]

    refresh_data_dir = feeds(
        chain_blocks=[
            *(make_debt_header(block, 2) for block in (150, 200, 300, 301, 400, 449)),
            make_debt_header(250, None),
        ]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            extend_market_debt(spark, refresh_data_dir, warehouse, step=50),
            "block",
            "market_debt",
            "written_by",
        ) == [
            (100, 1, "backfill"),
            (200, 1, "backfill"),
            (300, 2, "refresh"),
        ]
    assert "failed at 1 sampled blocks" in caplog.text


def test_every_failed_block_is_reported(spark, feeds, warehouse, caplog):
    headers = [
        *(make_debt_header(block, None) for block in range(150)),
        make_debt_header(150, 1),
        make_debt_header(151, 1),
    ]
    assert (
        market_debt_backfill(
            spark, feeds(chain_blocks=headers), warehouse, start=0, step=1
        ).count()
        == 1
    )
    assert sorted(
        int(row["block"]) for row in read_csv_report(Path(warehouse, FAILURE_REPORT))
    ) == list(range(150))
    assert "failed at 150 sampled blocks" in caplog.text

    extend_market_debt(
        spark,
        feeds(chain_blocks=[make_debt_header(160, None), make_debt_header(170, 1)]),
        warehouse,
        step=10,
    )
    assert read_csv_report(Path(warehouse, FAILURE_REPORT)) == [{"block": "160"}]


def test_failed_blocks_are_retried_until_stored_and_interrupted_run_commits_nothing(
    spark, feeds, warehouse
):
    def run_sampling(headers: list[dict], *range_args: int, **options) -> DebtRunReport:
        return sample_market_debt(
            CHAIN_BLOCKS.raw(spark, feeds(chain_blocks=headers)),
            warehouse,
            *range_args,
            **options,
        )

    def collect_failed_blocks() -> list[tuple]:
        return collect_sorted_rows(failed_blocks(open_market_debt(spark, warehouse)))

    no_markets_header = make_debt_header(30, 1) | {"markets": []}
    initial_headers = [
        make_debt_header(0, 1),
        make_debt_header(10, None),
        no_markets_header,
        make_debt_header(40, 1),
    ]
    assert run_sampling(initial_headers, 0, 50, 10) == DebtRunReport(
        run=1, stored=2, skipped=0, failed=3
    )
    assert collect_failed_blocks() == [
        (10, "call failed", 1, 1),
        (20, "absent", 1, 1),
        (30, "no markets", 1, 1),
    ]

    updated_headers = [
        *(make_debt_header(block, 2) for block in (0, 5, 20, 40, 50, 70)),
        no_markets_header,
    ]
    with stopping_at(1):
        run_sampling(updated_headers, step=10)
    assert run_sampling(updated_headers, step=10) == DebtRunReport(2, 2, 1, 3)
    assert run_sampling(updated_headers, 0, 10, 5) == DebtRunReport(3, 1, 1, 3)
    assert collect_sorted_rows(
        debt_coverage(spark, warehouse),
        "block",
        "status",
        "market_debt",
        "first_run",
        "last_run",
    ) == [
        (0, "stored", 1, 1, 1),
        (5, "stored", 2, 3, 3),
        (10, "failed", None, 1, 3),
        (20, "stored", 2, 1, 2),
        (30, "failed", None, 1, 3),
        (40, "stored", 1, 1, 1),
        (50, "stored", 2, 2, 2),
        (60, "failed", None, 2, 3),
    ]
    assert run_sampling(updated_headers, 0, 10, 5, backfill=True) == DebtRunReport(
        1, 2, 0, 0
    )
    assert collect_failed_blocks() == []


def test_block_calendar_resumes_and_preserves_existing_entries(spark, feeds, tmp_path):
    start_ts = to_epoch_seconds("2022-10-28")
    headers = [
        {"block": 5, "ts": start_ts + 3 * HOUR},
        {"block": 4, "ts": start_ts + 3 * HOUR},
    ]
    headers += [
        {"block": 3, "ts": start_ts + 3 * HOUR - 1},
        {"block": 9, "ts": start_ts + 31 * HOUR},
    ]
    calendar_path = tmp_path / "blocks.json"
    calendar_path.write_text("[]")
    extend_block_calendar(
        spark, feeds(chain_blocks=headers), str(tmp_path), through=date(2022, 10, 29)
    )
    first_run = json.loads(calendar_path.read_text())
    assert first_run[0] == {
        "ts": (start_ts + 3 * HOUR) * 1000,
        "date": "2022-10-28T03:00:00Z",
        "block": 4,
        "ts_block": start_ts + 3 * HOUR,
    }

    late_headers = [
        {"block": 7, "ts": start_ts + 12 * HOUR},
        {"block": 8, "ts": start_ts + 28 * HOUR},
    ]
    extend_block_calendar(
        spark, feeds(chain_blocks=headers + late_headers), str(tmp_path)
    )
    second_run = json.loads(calendar_path.read_text())
    assert second_run[:8] == first_run
    assert [tick["block"] for tick in second_run] == [4, *[9] * 7, 8, 9]


def test_block_range_requires_two_calendar_ticks(spark, feeds):
    headers = [
        {"block": 1, "ts": to_epoch_seconds("2022-08-16", 7)},
        {"block": 2, "ts": to_epoch_seconds("2022-08-23")},
    ]
    blocks_df = CHAIN_BLOCKS.raw(spark, feeds(chain_blocks=headers))
    assert get_block_range(blocks_df, date(2022, 8, 16), date(2022, 8, 23)) == (1, 2)
    for start_day, end_day in [(23, 30), (16, 16), (20, 17)]:
        with pytest.raises(ValueError, match="needs two"):
            get_block_range(blocks_df, date(2022, 8, start_day), date(2022, 8, end_day))


def test_overlap_window_recovers_late_arriving_rows(sync, stored):
    sync(TRANSFER_TABLE, [make_event("a", 7), make_event("b", 10)])
    sync(
        TRANSFER_TABLE,
        [
            make_event("too late", 6),
            make_event("a", 7),
            make_event("late", 7),
            make_event("b", 10),
        ],
        overlap=3,
    )
    assert stored(TRANSFER_TABLE, "id") == [("a",), ("b",), ("late",)]


def test_remote_refresh_requests_only_rows_at_or_after_cursor(spark, stored, warehouse):
    def make_fetcher(rows: list[dict], expected_cursor: int | None):
        def fetch(request):
            if (request.cursor, request.from_cursor) != ("ts", expected_cursor):
                raise ValueError(f"unexpected {request}")
            return [] if request.after_id else rows

        return fetch

    sync_remote_entity(
        spark,
        TRANSFER_TABLE,
        make_fetcher([{"id": "a", "ts": 5}], None),
        warehouse,
        boundaries=[],
    )
    sync_remote_entity(
        spark,
        TRANSFER_TABLE,
        make_fetcher([{"id": "b", "ts": 5}], 5),
        warehouse,
        boundaries=[],
    )
    assert stored(TRANSFER_TABLE, "id", "first_run") == [("a", 1), ("b", 2)]


TIPS_CONFIG = {
    "table": "tips",
    "pages": "keeperTips",
    "cursor": "ts",
    "columns": ["id", "ts", "keeper", "tip"],
    "fields": {"ts": "timestamp", "keeper": "paidTo.address"},
    "types": {
        "id": "string",
        "ts": "integer_text",
        "keeper": "string",
        "tip": "amount",
    },
}


def tip(id: str, ts: int | str, tip_amount: str = amount(1)) -> dict:
    return {
        "id": id,
        "timestamp": str(ts),
        "paidTo": {"address": f"0x{id}"},
        "tip": tip_amount,
    }


def test_ingests_raw_pages_into_table_defined_by_config_file(
    spark, feeds, stored, warehouse, tmp_path
):
    (tmp_path / "tips.json").write_text(json.dumps(TIPS_CONFIG))
    entity = Entity.from_config(TIPS_CONFIG)
    pages = [
        page(1, "keeperTips", [tip("a", 5), tip("b", 10), tip("c", 10)]),
        page(2, "keeperTips", "<html>"),
    ]
    report_df = sync_configured_tables(
        spark, feeds(feed_pages=pages), warehouse, str(tmp_path), backfill=True
    )
    assert collect_sorted_rows(report_df) == [("tips", 3, 0)]

    corrections = [
        tip("a", 11, "bad"),
        tip("b", 9, amount(2)),
        tip("behind", 9),
        tip("timeless", "soon"),
    ]
    pages += [
        page(3, "keeperTips", corrections),
        page(4, "balances", [tip("other entity", 12)]),
    ]
    for expected_counts in ((2, 1), (0, 0)):
        report_df = sync_configured_tables(
            spark, feeds(feed_pages=pages), warehouse, str(tmp_path)
        )
        assert collect_sorted_rows(report_df) == [("tips", *expected_counts)]
        assert stored(entity, *entity.columns, "written_by") == [
            ("a", 11, "0xa", None, "refresh"),
            ("b", 10, "0xb", 1, "load"),
            ("c", 10, "0xc", 1, "refresh"),
        ]
        assert collect_sorted_rows(entity.open_quarantine(spark, warehouse).read()) == [
            (2, "<html>")
        ]


def test_fetch_request_uses_source_field_name_for_cursor(spark, stored, warehouse):
    entity = Entity.from_config(TIPS_CONFIG)
    rows_by_cursor = {None: [tip("a", 5)], 5: [tip("b", 7)]}

    def fetch(request):
        if (request.cursor, request.fields) != (
            "timestamp",
            ("id", "timestamp", "paidTo", "tip"),
        ):
            raise ValueError(f"unexpected {request}")
        return [] if request.after_id else rows_by_cursor[request.from_cursor]

    for _ in rows_by_cursor:
        sync_remote_entity(spark, entity, fetch, warehouse, boundaries=[])
    assert stored(entity, *entity.columns) == [("a", 5, "0xa", 1), ("b", 7, "0xb", 1)]
