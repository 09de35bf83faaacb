from dataclasses import replace
from datetime import date
from random import Random

import pytest

from perplake.functions.periods import DAY
from perplake.ingest.entities import (
    ENTITIES,
    ORDER_TABLE,
    TRADE_TABLE,
    Entity,
    find_entity,
)
from perplake.ingest.evolution import ConfigurationChangedError
from perplake.ingest.repair import repair_warehouse
from perplake.ingest.sync import BadValuesError
from perplake.ingest.warehouse import MissingTableError, backfill_all_tables
from perplake.operators import probing
from tests.builders import make_event, collect_sorted_rows, stopping_at
from tests.measuring import measured
from tests.odd_exchange import generate_edge_case_feeds

FIRST_DAY = date(1970, 1, 1)
THIRD_DAY = date(1970, 1, 3)


@pytest.fixture
def repair(spark, feeds, warehouse):
    def run_repair(entity, rows, **options) -> list[tuple]:
        report_df = repair_warehouse(
            spark,
            feeds(**{entity.source.name: rows}),
            warehouse,
            entities=[entity],
            **options,
        )
        return collect_sorted_rows(report_df.drop("table_name"))

    return run_repair


def test_appends_late_rows_idempotently_without_rewriting_files(
    spark, warehouse, sync, repair, stored
):
    on_time_rows = [make_event("a", 1), make_event("c", 9 * DAY)]
    late_row = make_event("b", 2 * DAY, indexed=10 * DAY, price=7)
    sync(TRADE_TABLE, on_time_rows, backfill=True)
    sync(TRADE_TABLE, [*on_time_rows, late_row])
    version_before = TRADE_TABLE.open(spark, warehouse).version
    source_rows = [late_row, late_row, on_time_rows[1]]
    expected_drift = [(FIRST_DAY, 0, 0, 1), (THIRD_DAY, 1, 0, 0)]
    assert repair(TRADE_TABLE, source_rows, dry_run=True) == expected_drift
    with stopping_at(1):
        repair(TRADE_TABLE, source_rows)
    assert TRADE_TABLE.open(spark, warehouse).version == version_before

    assert repair(TRADE_TABLE, source_rows) == expected_drift
    version_after = TRADE_TABLE.open(spark, warehouse).version
    assert set(version_before.files) < set(version_after.files)
    rows = stored(TRADE_TABLE, "id", "price", "written_by")
    assert rows == [("a", None, "load"), ("b", 7, "repair"), ("c", None, "refresh")]
    assert repair(TRADE_TABLE, source_rows) == expected_drift[:1]
    assert TRADE_TABLE.open(spark, warehouse).version == version_after


def test_upserts_latest_order_revision_and_reverts_only_with_drop_withdrawn(
    sync, repair, stored
):
    pending_orders = [make_event(order_id, 1, status="Pending") for order_id in "abc"]
    sync(
        ORDER_TABLE,
        [*pending_orders, make_event("b", 1, indexed=5, status="Filled")],
        backfill=True,
    )
    source_rows = [
        *pending_orders[:2],
        make_event("a", 1, indexed=7, status="Open"),
        make_event("a", 2 * DAY, status="Cancelled"),
    ]
    assert repair(ORDER_TABLE, source_rows) == [
        (FIRST_DAY, 0, 0, 2),
        (THIRD_DAY, 0, 1, 0),
    ]
    columns = ("id", "status", "first_run")
    assert stored(ORDER_TABLE, *columns) == [
        ("a", "Cancelled", 1),
        ("b", "Filled", 1),
        ("c", "Pending", 1),
    ]
    repair(ORDER_TABLE, source_rows, drop_withdrawn=True)
    assert stored(ORDER_TABLE, *columns) == [("a", "Cancelled", 1), ("b", "Pending", 1)]


@pytest.mark.parametrize("max_broadcast_bytes", [0, probing.MAX_BROADCAST_BYTES])
def test_repaired_tables_match_full_backfill(
    spark, feeds, tmp_path, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(probing, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = Random(max_broadcast_bytes)
    rows_by_feed = generate_edge_case_feeds(seed=1)
    old_data_dir, new_data_dir = (
        feeds(
            **{
                name: rng.sample(rows, len(rows) // 2)
                for name, rows in rows_by_feed.items()
            }
        )
        for _ in "ab"
    )
    repaired_dir = str(tmp_path / "repaired")
    backfilled_dir = str(tmp_path / "loaded")
    backfill_all_tables(spark, old_data_dir, repaired_dir)
    backfill_all_tables(spark, new_data_dir, backfilled_dir)
    report_df = repair_warehouse(
        spark, new_data_dir, repaired_dir, drop_withdrawn=True, entities=ENTITIES
    )
    assert all(report_df.groupBy().sum().first())
    for entity in ENTITIES:
        columns = (*entity.columns, *entity.revision, "bad_values")
        actual, expected = (
            collect_sorted_rows(entity.open(spark, path).read(), *columns)
            for path in (repaired_dir, backfilled_dir)
        )
        assert actual == expected


def test_deduplicates_before_shuffle_and_writes_only_late_row(spark, sync, repair):
    history = [make_event(str(ts), ts) for ts in range(500)]
    sync(TRADE_TABLE, history, backfill=True)
    with measured(spark) as metrics:
        assert repair(TRADE_TABLE, history + [make_event("late", 3)] * 20_000) == [
            (FIRST_DAY, 1, 0, 0)
        ]
    assert metrics.rows_written == 1
    assert metrics.rows_shuffled < 2 * len(history) + 50


def test_repairs_configured_table_with_encoded_renamed_key_and_no_timestamp(
    sync, repair, stored
):
    config = {
        "table": "traded",
        "feed": "trades",
        "key": ["symbol"],
        "columns": ["symbol"],
    }
    entity = Entity.from_config(
        config | {"types": {"symbol": "hex"}, "fields": {"symbol": "asset"}}
    )
    sync(entity, [make_event("a", 1, asset="ETH")])
    assert repair(
        entity,
        [
            make_event("a", 1, asset="ETH"),
            make_event("b", 1, asset="BTC"),
            make_event("c", 1),
        ],
    ) == [(None, 1, 0, 0)]
    assert stored(entity, "symbol") == [("BTC",), ("ETH",)]


def test_invalid_repairs_raise_and_leave_table_unchanged(sync, repair, stored):
    with pytest.raises(MissingTableError, match="trades"):
        repair(TRADE_TABLE, [])
    with pytest.raises(ValueError, match="backfill"):
        repair(find_entity("balances"), [])
    sync(TRADE_TABLE, [make_event("a", 5)], backfill=True)
    with pytest.raises(BadValuesError):
        repair(TRADE_TABLE, [make_event("b", 1, price="many")], strict=True)
    with pytest.raises(ConfigurationChangedError):
        repair(replace(TRADE_TABLE, columns=("id", "ts")), [make_event("b", 1)])
    assert stored(TRADE_TABLE, "id") == [("a",)]
