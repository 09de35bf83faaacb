from decimal import Decimal

import pytest

from perplake.functions.periods import DAY, HOUR
from perplake.plans.markets.funding import funding_rate_daily
from perplake.plans.markets.open_interest import open_interest_daily
from perplake.plans.markets.pnl import market_pnl, market_pnl_trend
from perplake.plans.markets.prices import price_candles
from perplake.plans.markets.summaries import market_debt_lookback, market_overview
from tests.builders import encode_row, make_event, read_csv_report, collect_sorted_rows


def header(block: int, **debts: int | Decimal | None) -> dict:
    return {
        "block": block,
        "ts": block,
        "markets": [
            encode_row(asset=asset, market_debt=debt) for asset, debt in debts.items()
        ],
    }


def test_pnl_rounds_half_even_and_requires_transfers_and_trades(spark, feeds, tmp_path):
    debts = {"A": Decimal("0.125"), "B": Decimal("-0.135"), "C": None, "untraded": 9}
    flows = [make_event(asset, 0, asset=asset) for asset in debts]
    report = market_pnl(
        spark,
        feeds(chain_blocks=[header(1, **debts)], transfers=flows, trades=flows[:3]),
        str(tmp_path),
    )
    assert collect_sorted_rows(report, "asset", "net_pnl_clean") == [
        ("A", Decimal("0.12")),
        ("B", Decimal("-0.14")),
        ("C", None),
    ]
    assert {
        Decimal(row["total_net_pnl"])
        for row in read_csv_report(tmp_path / "market_pnl")
    } == {Decimal("-0.01")}


def test_pnl_trend_accumulates_flows_up_to_each_sample(spark, feeds, tmp_path):
    data_dir = feeds(
        chain_blocks=[header(block, ETH=1000, BTC=0) for block in (0, 10, 20, 30)],
        transfers=[make_event("in", 10, asset="ETH", size=800)],
        trades=[make_event("fee", 11, asset="ETH", fees_paid=50)],
    )
    market_pnl_trend(spark, data_dir, str(tmp_path), start=0, step=10)
    written = [
        (row["asset"], Decimal(row["staker_pnl"]))
        for row in read_csv_report(tmp_path / "market_pnl_trend")
    ]
    assert written == [*[("BTC", 0)] * 3, ("ETH", -1000), ("ETH", -200), ("ETH", -150)]


def test_debt_lookback_fills_block_asset_grid_and_writes_wide_report(
    spark, feeds, tmp_path
):
    data_dir = feeds(
        chain_blocks=[
            header(1, OLD=1),
            header(11, BTC=1),
            header(30, NEAR=1),
            header(31, ETH=2),
        ]
    )
    long_df = market_debt_lookback(spark, data_dir, str(tmp_path), samples=3, step=10)
    assert collect_sorted_rows(long_df, "block", "asset", "market_debt") == [
        (11, "BTC", 1),
        (11, "ETH", None),
        (31, "BTC", None),
        (31, "ETH", 2),
    ]
    wide_rows = read_csv_report(tmp_path / "market_debt_wide")
    assert [
        (row["block"], bool(row["BTC"]), bool(row["ETH"])) for row in wide_rows
    ] == [("11", True, False), ("31", False, True)]
    with pytest.raises(ValueError, match="negative"):
        market_debt_lookback(spark, data_dir, samples=-1)


def test_overview_handles_missing_global_settings(spark, feeds):
    overview = market_overview(spark, feeds(chain_blocks=[header(1, ETH=5)]))
    assert collect_sorted_rows(overview, "asset", "market_debt", "min_keeper_fee") == [
        ("ETH", 5, None)
    ]


def test_funding_rate_is_forward_filled_until_next_update(spark, feeds):
    updates = [
        make_event(
            "overruled", 12 * HOUR, asset="ETH", funding_rate=9, sequence_length=None
        ),
        make_event("first", 12 * HOUR, asset="ETH", funding_rate=4, sequence_length=1),
        make_event("second", 2 * DAY + 6 * HOUR, asset="ETH", funding_rate=8),
    ]
    daily_rows = collect_sorted_rows(
        funding_rate_daily(spark, feeds(funding_rates=updates))
    )
    assert [row[2:] for row in daily_rows] == [
        (2, DAY / 2, 4, 4),
        (0, DAY, 4, 4),
        (1, DAY, 7, 8),
    ]


def test_candle_open_and_close_are_ordered_by_timestamp_then_id(spark, feeds):
    fills = [
        ("b", 0, 30, 1),
        ("a", 0, 20, -2),
        ("d", HOUR - 1, 25, 1),
        ("c", HOUR - 1, 5, 1),
        ("unsized", 9, 99, None),
    ]
    fills.append(("empty", 2 * HOUR, 7, 0))
    trades = [
        make_event(id, ts, asset="ETH", price=price, size=size)
        for id, ts, price, size in fills
    ]
    assert collect_sorted_rows(price_candles(spark, feeds(trades=trades * 2))) == [
        ("ETH", 0, 20, 30, 5, 25, 4, 100, 20),
        ("ETH", 2 * HOUR, 7, 7, 7, 7, 1, 0, None),
    ]


def test_open_interest_forward_fills_inactive_days_and_ignores_out_of_order_blocks(
    spark, feeds
):
    changes = [
        ("long", 5, DAY - 1, "ETH", 3),
        ("long", 4, DAY, "ETH", 99),
        ("long", 6, 3 * DAY, "BTC", 1),
    ]
    changes += [("short", 1, DAY, "ETH", -5), ("short", 2, 2 * DAY, "ETH", None)]
    versions = [
        encode_row(id=id, block=b, ts=ts, asset=asset, size=size, is_open=True)
        for id, b, ts, asset, size in changes
    ]
    daily_rows = collect_sorted_rows(
        open_interest_daily(spark, feeds(position_versions=versions * 2))
    )
    assert [(day.day, *metrics) for day, *metrics in daily_rows] == [
        (1, "ETH", 1, 3, 0, 3),
        (2, "ETH", 2, 3, 5, -2),
        (3, "ETH", 1, 3, 0, 3),
        (4, "BTC", 1, 1, 0, 1),
    ]
