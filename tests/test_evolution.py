"""Tests for schema evolution and other configuration changes to stored tables."""

import pytest

from perplake.ingest.entities import ENTITIES, Entity, load_entity_configs
from perplake.ingest.evolution import ConfigurationChangedError
from perplake.ingest.sync import BadValuesError, upsert_raw_records, sync_remote_entity
from perplake.ingest.warehouse import read_stored_tables
from tests.builders import amount, make_event, page, collect_sorted_rows, stopping_at
from tests.test_ingest import TIPS_CONFIG, tip

TYPES = {"id": "string", "account": "string", "ts": "bigint", "price": "amount"}


def trades(types: dict[str, str] = TYPES, **overrides) -> Entity:
    config = {
        "table": "fills",
        "feed": "trades",
        "cursor": "ts",
        "columns": list(types),
        "types": types,
    }
    return Entity.from_config(config | overrides)


WIDENED_TRADES = trades(TYPES | {"fees_paid": "amount"})


@pytest.mark.parametrize(
    "entity", [*ENTITIES, *load_entity_configs()], ids=lambda entity: entity.table
)
def test_config_round_trip_preserves_config_and_schema(spark, warehouse, entity):
    restored_entity = Entity.from_config(entity.to_config())
    assert restored_entity.to_config() == entity.to_config()
    assert (
        restored_entity.open(spark, warehouse).schema
        == entity.open(spark, warehouse).schema
    )


def test_added_column_is_backfilled_for_existing_rows(sync, stored, caplog):
    existing_events = [
        make_event("a", 1, price="bad", fees_paid=3),
        make_event("b", 2, fees_paid="bad"),
        make_event("edge", 5, fees_paid=4),
    ]
    sync(
        trades(),
        [*existing_events, make_event("lost", 1, price="bad", fees_paid=9)],
        backfill=True,
    )
    feed = [
        *existing_events,
        *existing_events,
        make_event("behind", 3, fees_paid=1),
        make_event("new", 6, fees_paid=5),
    ]

    report = sync(WIDENED_TRADES, feed)
    assert (report.change.added, report.rows_filled, report.rows_lost) == (
        ("fees_paid",),
        3,
        1,
    )
    assert (report.bad_values_filled, report.rows_written) == (1, 2)
    assert "added fees_paid, and filled 3 rows with 1 bad values" in caplog.text
    expected = [
        ("a", 3, 1, 1),
        ("b", None, 1, 1),
        ("edge", 4, 0, 1),
        ("lost", None, 1, 1),
        ("new", 5, 0, 2),
    ]
    assert (
        stored(WIDENED_TRADES, "id", "fees_paid", "bad_values", "first_run") == expected
    )

    assert not sync(WIDENED_TRADES, feed).change
    assert (
        stored(WIDENED_TRADES, "id", "fees_paid", "bad_values", "first_run") == expected
    )


def test_dropped_column_clears_its_bad_value_count_and_is_backfilled_when_readded(
    sync, stored
):
    feed = [
        make_event("a", 1, fees_paid="bad"),
        make_event("b", 2, fees_paid=7),
        make_event("c", 3),
    ]
    sync(WIDENED_TRADES, feed)
    assert sync(trades(), feed).change.dropped == ("fees_paid",)
    assert stored(WIDENED_TRADES, "id", "fees_paid", "bad_values") == [
        ("a", None, 0),
        ("b", None, 0),
        ("c", None, 0),
    ]
    sync(WIDENED_TRADES, feed)
    assert stored(WIDENED_TRADES, "id", "fees_paid", "bad_values") == [
        ("a", None, 1),
        ("b", 7, 0),
        ("c", None, 0),
    ]


def test_incompatible_changes_raise_descriptive_errors_unless_backfilling(
    spark, sync, stored, warehouse
):
    feed = [make_event("a", 1, account="0x1", price=2)]
    sync(trades(), feed)
    retyped_entity = trades(TYPES | {"price": "string"})
    entities_by_error = {
        "the type of price changed from amount to string": retyped_entity,
        "the type of price changed from amount to plain_decimal": trades(
            TYPES | {"price": "plain_decimal"}
        ),
        "the key changed from id to account": trades(key=["account"]),
        "the cursor changed from ts to none": trades(cursor=None),
        "the source field of price changed from price to size": trades(
            fields={"price": "size"}
        ),
        "the order of revisions changed from none to ts": trades(version="ts"),
    }
    for error_message, entity in entities_by_error.items():
        with pytest.raises(ConfigurationChangedError, match=f"fills: {error_message}"):
            sync(entity, feed)
    assert trades().open(spark, warehouse).version.number == 1

    sync(retyped_entity, feed, backfill=True)
    assert stored(retyped_entity, "price") == [(amount(2),)]


def test_interrupted_or_rejected_schema_change_leaves_table_unchanged(
    spark, sync, stored, warehouse
):
    feed = [
        make_event("a", 1, fees_paid="bad"),
        make_event("b", 2, fees_paid=7),
        make_event("c", 3),
    ]
    sync(trades(), feed)
    with pytest.raises(BadValuesError):
        sync(WIDENED_TRADES, feed, strict=True)
    with stopping_at(1):
        sync(WIDENED_TRADES, feed)
    [table_df] = read_stored_tables(spark, warehouse, "fills")
    assert (
        "fees_paid" not in table_df.columns and len(collect_sorted_rows(table_df)) == 3
    )
    sync(WIDENED_TRADES, feed)
    assert stored(WIDENED_TRADES, "id", "fees_paid") == [
        ("a", None),
        ("b", 7),
        ("c", None),
    ]


def test_streaming_upsert_rejects_schema_mismatch(spark, feeds, sync, warehouse):
    sync(trades(), [make_event("a", 1)])
    with pytest.raises(ConfigurationChangedError, match="fees_paid. Sync it first"):
        upsert_raw_records(
            WIDENED_TRADES,
            WIDENED_TRADES.source.raw(spark, feeds()),
            WIDENED_TRADES.open(spark, warehouse),
            warehouse,
        )


def test_added_columns_are_backfilled_from_original_source_page(sync, stored):
    pages = [page(1, "keeperTips", [tip("a", 5, amount(1)), tip("b", 9)])]
    sync(
        Entity.from_config(TIPS_CONFIG | {"columns": ["id", "ts"]}),
        pages,
        backfill=True,
    )
    late_correction_page = page(2, "keeperTips", [tip("a", 6, amount(2))])
    assert (
        sync(
            entity := Entity.from_config(TIPS_CONFIG), [*pages, late_correction_page]
        ).pages_parsed
        == 2
    )
    assert stored(entity, *entity.columns) == [("a", 5, "0xa", 1), ("b", 9, "0xb", 1)]


def test_added_column_refetches_full_remote_history_once(spark, stored, warehouse):
    rows = [
        {"id": "a", "ts": 1, "fees_paid": amount(3)},
        {"id": "b", "ts": 2, "fees_paid": amount(4)},
    ]

    def make_fetcher(expected_cursor: int | None):
        def fetch(request):
            if request.from_cursor != expected_cursor:
                raise ValueError(f"unexpected {request}")
            return [] if request.after_id else rows

        return fetch

    for entity, expected_cursor in (
        (trades(), None),
        (WIDENED_TRADES, None),
        (WIDENED_TRADES, 2),
    ):
        sync_remote_entity(spark, entity, make_fetcher(expected_cursor), warehouse)
    assert stored(WIDENED_TRADES, "id", "fees_paid") == [("a", 3), ("b", 4)]
