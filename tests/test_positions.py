from datetime import date
from decimal import Decimal

import pytest

from perplake.functions.periods import DAY
from perplake.plans.positions.funding import position_funding_accrual
from perplake.plans.positions.outcomes import position_outcomes
from perplake.plans.positions.snapshots import (
    mark_open_positions,
    open_positions_at_block,
)
from perplake.plans.positions.valuation import daily_mark_to_market
from tests.builders import to_epoch_seconds, encode_row, make_event, collect_sorted_rows


def version(id: str, block: int, **overrides: object) -> dict:
    return encode_row(
        id=id,
        block=block,
        **{"ts": block, "is_open": True, "market": "m", "account": "owner"} | overrides,
    )


def test_open_positions_use_latest_version_as_of_block(spark, feeds):
    versions = [
        *(
            version("changed", 5, size=1, margin=9),
            version("changed", 10, size=2),
            version("changed", 11, size=3),
        ),
        *(version("closed", 5), version("closed", 10, is_open=False)),
        *(version("unknown", 5), version("unknown", 6, is_open=None)),
        version("later", 11),
    ]
    open_positions = open_positions_at_block(
        spark, feeds(position_versions=versions * 2), block=10
    )
    assert collect_sorted_rows(
        open_positions, "id", "version_block", "size", "margin"
    ) == [("changed", 10, 2, None)]


def test_marks_track_account_changes_and_deduplicate_holdings(spark, feeds):
    versions = [
        version("moves", 10, abstract_account="first proxy"),
        version("moves", 20, abstract_account="second proxy", account="buyer"),
        version("moves", 21, is_open=False),
        version("twin", 1, abstract_account="first proxy"),
        version("unmarked", 11, abstract_account="first proxy", market="other"),
        version("without a holder", 1),
    ]
    marks = [
        (10, "first proxy", 5, 1),
        (20, "first proxy", None, 2),
        (20, "second proxy", -7, None),
        (30, "x", 9, 9),
    ]
    details = [
        encode_row(block=b, market="m", account=a, profit_loss=p, accrued_funding=f)
        for b, a, p, f in marks
    ]
    assert collect_sorted_rows(
        mark_open_positions(
            spark, feeds(position_versions=versions, position_details=details * 2)
        )
    ) == [
        (10, "owner", 1, 0, 5, 1),
        (20, "buyer", 1, 0, -7, 0),
        (20, "owner", 2, 2, 0, 2),
        (30, "owner", 2, 2, 0, 0),
    ]


def test_funding_accrues_between_trades_using_index_as_of_trade_time(spark, feeds):
    index_rows = [
        ("u1", 10, 1, 100),
        ("u0", 20, 2, 103),
        ("u9", 20, None, 999),
        ("u2", 25, 3, None),
        ("u3", 31, 4, 110),
    ]
    updates = [
        make_event(id, ts, asset="ETH", sequence_length=sequence, funding=index)
        for id, ts, sequence, index in index_rows
    ]
    fills = [
        ("before any index", 9, 1),
        ("b", 10, 2),
        ("a", 10, 50),
        ("c", 30, None),
        ("d", 31, -4),
        ("e", 40, 0),
    ]
    trades = [
        make_event(id, ts, position_id="p", asset="ETH", position_size=size)
        for id, ts, size in fills
    ]
    trades.append(
        make_event("alone", 10, position_id="q", asset="ETH", position_size=1)
    )
    result = position_funding_accrual(
        spark, feeds(trades=trades * 2, funding_rates=updates)
    )
    assert collect_sorted_rows(result) == [("p", 3, 2, 2 * 3), ("q", 0, 0, 0)]


def test_trades_with_same_timestamp_are_paired_in_id_order_across_partitions(
    unmerged, feeds
):
    sizes = range(2_001)
    trades = [
        make_event(
            f"{size:04d}", 7, position_id="p", asset="AB"[size % 2], position_size=size
        )
        for size in sizes
    ]
    updates = [
        make_event("a", 0, asset="A", funding=0),
        make_event("b", 7, asset="B", funding=1),
    ]
    result = position_funding_accrual(
        unmerged, feeds(trades=trades, funding_rates=updates)
    )
    assert collect_sorted_rows(result) == [("p", 2_000, 0, -1_000)]


def test_outcomes_group_closed_positions_by_close_month(spark, feeds):
    def make_closed_version(
        id: str, duration: int | None, pnl: int | None, **overrides: object
    ) -> dict:
        timestamps = {
            "open_ts": None if duration is None else 1_000 - duration,
            "close_ts": 1_000,
        }
        return version(
            id,
            2,
            asset="ETH",
            is_open=False,
            pnl_with_fees_paid=pnl,
            **timestamps | overrides,
        )

    versions = [
        make_closed_version("a", 10, 5),
        make_closed_version("b", 15, 0),
        make_closed_version("c", None, -8, is_liquidated=True),
    ]
    versions += [
        make_closed_version("reopened", 1, 1),
        version("reopened", 3),
        make_closed_version("d", None, None, close_ts=to_epoch_seconds("1970-02-01")),
    ]
    assert collect_sorted_rows(
        position_outcomes(spark, feeds(position_versions=versions))
    ) == [
        ("ETH", date(1970, 1, 1), 3, 1, 1, -3, 12.5),
        ("ETH", date(1970, 2, 1), 1, 0, 0, 0, None),
    ]


def test_mark_to_market_uses_last_price_even_if_stale(spark, feeds):
    versions = [
        version("short", 5, ts=DAY - 1, asset="ETH", size=-2, avg_entry_price=100),
        version("short", 4, ts=DAY, asset="ETH", size=-9, avg_entry_price=100),
        version("short", 6, ts=3 * DAY, is_open=False),
        version("unpriced", 1, ts=2 * DAY, asset="NEW", size=1, avg_entry_price=1),
    ]
    trades = [
        make_event(
            "b",
            5,
            account="owner",
            asset="ETH",
            price=90,
            pnl=3,
            fees_paid=Decimal("0.5"),
        ),
        make_event("a", 5, asset="ETH", price=1),
        make_event("c", 2 * DAY, asset="ETH", price=110),
        make_event("d", 3 * DAY, account="owner", asset="ETH", fees_paid=1),
    ]
    valuations = collect_sorted_rows(
        daily_mark_to_market(
            spark, feeds(position_versions=versions, trades=trades * 2)
        )
    )
    assert [(day.day, *metrics) for _, day, *metrics in valuations] == [
        (1, 1, 0, 180, 20, Decimal("2.5"), pytest.approx(22.5)),
        (2, 1, 0, 180, 20, Decimal("2.5"), pytest.approx(22.5)),
        (3, 2, 1, 220, -20, Decimal("2.5"), pytest.approx(-17.5)),
        (4, 1, 1, 0, 0, Decimal("1.5"), pytest.approx(1.5)),
    ]
