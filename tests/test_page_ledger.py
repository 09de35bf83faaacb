"""Compare incremental refreshes, which parse only new pages, with a reference that reparses every page."""

from itertools import count
from random import Random

import pytest

from perplake.ingest.entities import Entity
from perplake.ingest.page_ledger import PageLedger
from tests.builders import amount, page, collect_sorted_rows, stopping_at
from tests.test_ingest import TIPS_CONFIG, tip

ENTITY = Entity.from_config(TIPS_CONFIG)

type Listing = list[tuple[str, int | None, int]]


def landed(records_by_page: dict[int, Listing]) -> list[dict]:
    return [
        page(
            page_number,
            "keeperTips",
            [
                tip(id, "never" if ts is None else ts, amount(tip_amount))
                for id, ts, tip_amount in records
            ],
        )
        for page_number, records in records_by_page.items()
    ]


def run_refresh(
    table: dict, records_by_page: dict[int, Listing], overlap: int | None
) -> dict:
    """Return the expected table after reparsing every page. An `overlap` of None models an entity with no cursor."""
    records = {
        record[0]: (*record, "refresh")
        for page_number in sorted(records_by_page)
        for record in records_by_page[page_number]
    }
    timestamps = [ts for _, ts, _, _ in table.values() if ts is not None]
    if overlap is None or not timestamps:
        return table | records
    return table | {
        id: row
        for id, row in records.items()
        if row[1] is not None and row[1] >= max(timestamps) - overlap
    }


@pytest.mark.parametrize("overlaps", [(0, 0, 40, 0), (None, None)])
def test_incremental_refresh_matches_full_reparse_for_out_of_order_pages(
    sync, stored, overlaps
):
    entity = Entity.from_config(
        TIPS_CONFIG | {"cursor": None if None in overlaps else "ts"}
    )
    rng = Random(3)
    tip_amounts = count()
    page_numbers = rng.sample(range(1_000), 25)
    records_by_page = {}

    def add_pages(run: int) -> list[dict]:
        for page_number in page_numbers[5 * run : 5 * run + 5]:
            timestamps = (rng.choice((None, *range(20 * run + 20))) for _ in range(12))
            records_by_page[page_number] = [
                (str(rng.randrange(80)), ts, next(tip_amounts)) for ts in timestamps
            ]
        return landed(records_by_page)

    sync(entity, add_pages(0), backfill=True)
    expected = {
        id: (*row[:3], "load")
        for id, row in run_refresh({}, records_by_page, None).items()
    }
    for run, overlap in enumerate(overlaps, start=1):
        assert sync(entity, add_pages(run), overlap=overlap or 0).pages_parsed == 5
        expected = run_refresh(expected, records_by_page, overlap)
        assert stored(entity, "id", "ts", "tip", "written_by") == sorted(
            expected.values()
        )


def test_skipped_correction_takes_precedence_over_late_arriving_page(sync, stored):
    records_by_page = {1: [("a", 5, 1), ("b", 9, 1)]}
    sync(ENTITY, landed(records_by_page), backfill=True)
    for new_page in ({3: [("a", 6, 3)]}, {2: [("a", 10, 2), ("c", 10, 2)]}):
        records_by_page |= new_page
        sync(ENTITY, landed(records_by_page))
    assert stored(ENTITY, "id", "tip") == [("a", 1), ("b", 1), ("c", 2)]


def test_consumed_pages_are_not_reparsed_until_backfill(spark, sync, stored, warehouse):
    sync(ENTITY, [*landed({7: [("a", 5, 1)], 8: []}), page(9, "keeperTips", "<html>")])
    altered_pages = landed(
        {
            7: [("altered", 6, 1)],
            8: [("altered", 6, 1)],
            9: [("altered", 6, 1)],
            2: [("late", 6, 1)],
        }
    )
    assert sync(ENTITY, altered_pages).pages_parsed == 1
    assert stored(ENTITY, "id") == [("a",), ("late",)]
    table = ENTITY.open(spark, warehouse)
    expected_entries = [
        (2, 2, 1, False),
        (7, 1, 1, False),
        (8, 1, 0, False),
        (9, 1, 0, True),
    ]
    assert (
        collect_sorted_rows(PageLedger(ENTITY, table).consumed.read())
        == expected_entries
    )

    assert sync(ENTITY, altered_pages).pages_parsed == 0
    assert table.reopened().version == table.version
    assert sync(ENTITY, altered_pages[:1], backfill=True).pages_parsed == 1
    assert sync(ENTITY, altered_pages).pages_parsed == 3


@pytest.mark.parametrize("change", [1, 2, 3], ids=["table", "passed over", "consumed"])
def test_next_run_recovers_from_failure_at_any_commit(sync, stored, change):
    records_by_page = {1: [("a", 5, 1), ("b", 9, 1)]}
    sync(ENTITY, landed(records_by_page), backfill=True)
    records_by_page[3] = [("a", 6, 3), ("c", 11, 3)]
    with stopping_at(change):
        sync(ENTITY, landed(records_by_page))
    records_by_page[2] = [("a", 12, 2)]
    sync(ENTITY, landed(records_by_page))
    assert stored(ENTITY, "id", "tip", "written_by") == [
        ("a", 1, "load"),
        ("b", 1, "refresh"),
        ("c", 3, "refresh"),
    ]
