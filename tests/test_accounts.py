from datetime import date
from decimal import Decimal

import pytest

from perplake.functions.periods import WEEK
from perplake.plans.accounts.adhoc import adhoc_sql_account_summary, query_feeds
from perplake.plans.accounts.allocations import allocation_overlap
from perplake.plans.accounts.drawdown import account_drawdown
from perplake.plans.accounts.export import portfolio_export
from perplake.plans.accounts.margin import margin_snapshots, owner_net_flows
from perplake.plans.accounts.portfolio import (
    portfolio_by_asset,
    portfolio_value,
    portfolio_with_wallet,
)
from tests.builders import (
    amount,
    to_epoch_seconds,
    encode_row,
    make_event,
    page,
    read_csv_report,
    collect_sorted_rows,
    write_rows,
)


@pytest.fixture
def one_trader(feeds) -> str:
    def make_events(column: str, entries: list[tuple[int, str, int]]) -> list[dict]:
        return [
            make_event(
                str(week), week * WEEK, account="0xAb", asset=asset, **{column: value}
            )
            for week, asset, value in entries
        ]

    wallet_balance = {
        "id": "w",
        "account": "0xaB",
        "timestamp": str(3 * WEEK),
        "amount": "0.5",
        "synth": {"symbol": "sUSD"},
    }
    return feeds(
        trades=make_events("margin", [(2, "ETH", 95), (5, "BTC", 70), (6, "ETH", 0)]),
        transfers=make_events(
            "size", [(1, "ETH", 100), (3, "BTC", 50), (4, "ETH", -20), (5, "BTC", 5)]
        ),
        feed_pages=[page(1, "balances", [wallet_balance])],
    )


def test_trade_sets_balance_and_transfer_increments_it(spark, one_trader, tmp_path):
    history_df = portfolio_value(spark, one_trader, str(tmp_path))
    assert [row[-1] for row in collect_sorted_rows(history_df)] == [
        100,
        95,
        145,
        125,
        150,
        75,
    ]
    assert {row["account"] for row in read_csv_report(tmp_path / "portfolio")} == {
        "0xab"
    }
    assert len(read_csv_report(tmp_path / "margin_events")) == 7


def test_asset_columns_are_configurable(spark, one_trader):
    history_df = portfolio_by_asset(spark, one_trader, assets=["BTC", "never.seen"])
    assert history_df.columns == ["account", "ts", "btc", "never.seen", "other_assets"]
    assert [row[2:] for row in collect_sorted_rows(history_df)][1:5] == [
        (0, 0, 95),
        (50, 0, 95),
        (50, 0, 75),
        (75, 0, 75),
    ]


def test_wallet_balance_is_forward_filled(spark, one_trader, tmp_path):
    portfolio_with_wallet(spark, one_trader, str(tmp_path))
    report_rows = sorted(
        read_csv_report(tmp_path / "portfolio_with_wallet"),
        key=lambda row: int(row["ts"]),
    )
    assert [float(row["total"]) for row in report_rows] == [
        100,
        95,
        145.5,
        125.5,
        150.5,
        75.5,
    ]


def test_drawdown_ties_resolve_to_earliest_trough(spark, feeds):
    pnl_by_ts = {0: 10, WEEK: -4, WEEK + 1: 9, WEEK + 2: -4, 2 * WEEK: Decimal("1E-18")}
    trades = [
        make_event(str(ts), ts, account="a", pnl=pnl) for ts, pnl in pnl_by_ts.items()
    ] + [make_event("x", 0, account="b", pnl=1)]
    assert collect_sorted_rows(account_drawdown(spark, feeds(trades=trades))) == [
        ("a", 5, Decimal("11.000000000000000001"), 15, 4, WEEK),
        ("b", 1, 1, 1, 0, None),
    ]


def test_allocation_overlap_deduplicates_purchasers(spark, feeds, caplog):
    pages = [
        page(1, "stakers", f"A,{amount(1)}\nB,{amount(2)}\n,{amount(9)}"),
        page(2, "traders", f" b ,{amount(3)}\r\nC,{amount(4)}\r\nC,1e5"),
        page(
            3,
            "poolPurchases",
            [{"id": id, "purchaser": "B", "poolAddress": "0xPOOL"} for id in "xy"],
        ),
    ]
    overlap_df = allocation_overlap(spark, feeds(feed_pages=pages), pool="0xPool")
    assert collect_sorted_rows(overlap_df) == [
        ("all", 3, 3, 7, 10),
        ("other", 2, 1, 4, 5),
        ("purchaser", 1, 2, 3, 5),
    ]
    assert "dropped 1 lines without an address, met 1 bad amounts" in caplog.text


def test_adhoc_sql_supports_braces_and_ctes(spark, tmp_path):
    write_rows("trades", [make_event("a", 0, price=2)] * 2, tmp_path / "trades.parquet")
    query = "WITH dear AS (SELECT * FROM trades WHERE id RLIKE '^a{1}$') SELECT sum(price) FROM dear -- note\n;"
    assert collect_sorted_rows(query_feeds(spark, str(tmp_path), query)) == [(2,)]
    assert not spark.catalog.tableExists("trades")


def test_export_filters_accounts_sorts_rows_and_pivots_by_asset(
    unmerged, feeds, tmp_path
):
    special_char_asset = 'a,"b"\r\n%0A'
    precise_amount = Decimal("12345678901234567890.000000000000000001")
    transfer_rows = [
        ("0xB", 10, "eth", 1),
        ("0xb", 9, "ETH", precise_amount),
        ("0xb", 10, "sUSD", 4),
        ("0xa", 5, special_char_asset, 2),
    ]
    transfer_rows += [
        ("0xa", 100, special_char_asset, -2),
        ("0xc", 1, "not exported", 1),
    ]
    data_dir = feeds(
        transfers=[
            make_event(str(row), row[1], account=row[0], asset=row[2], size=row[3])
            for row in transfer_rows
        ]
    )
    portfolio_export(unmerged, data_dir, str(tmp_path))
    balances_df = portfolio_export(
        unmerged, data_dir, str(tmp_path), accounts=["0XA", "0xb"]
    )
    assert collect_sorted_rows(balances_df.drop("futures")) == [
        ("0xa", 5, special_char_asset, 2),
        ("0xa", 100, None, None),
        ("0xb", 9, "ETH", precise_amount),
        *[
            ("0xb", 10, asset, balance)
            for asset, balance in (("ETH", precise_amount), ("eth", 1), ("sUSD", 4))
        ],
    ]
    report_rows = read_csv_report(tmp_path / "margin_history")
    assert list(report_rows[0]) == [
        "account",
        "ts",
        "1:ETH",
        '2:a,"b"%0D%0A%250A',
        "3:eth",
        "4:sUSD",
        "futures",
    ]
    assert [row["ts"] for row in report_rows] == ["5", "100", "9", "10"]
    assert report_rows[-1]["futures"] == "12345678901234567891.000000000000000001"
    events = [
        (row["ts"], row["kind"]) for row in read_csv_report(tmp_path / "margin_events")
    ]
    assert events == [(ts, "transfer") for ts in ("5", "100", "9", "10", "10")]


def test_margin_snapshot_attributes_each_id_to_its_latest_account(spark, feeds):
    changes = [
        ("eth", 1, "a", 5, 5),
        ("btc", 10, "a", None, 2),
        ("btc", 11, "b", 0, 3),
        ("eth", 20, None, 7, 7),
    ]
    versions = [
        encode_row(
            id=id, block=block, account=account, margin=margin, deposits=deposits
        )
        for id, block, account, margin, deposits in changes
    ]
    assert collect_sorted_rows(
        margin_snapshots(spark, feeds(margin_versions=versions * 2), [0, 10, 19, 20])
    ) == [
        (10, "a", 2, 5, 7, 0, 10),
        (19, "a", 1, 5, 5, 0, 1),
        (19, "b", 1, 0, 3, 0, 11),
        (20, "b", 1, 0, 3, 0, 11),
    ]


def test_net_flows_aggregate_proxies_by_owner_and_accumulate_across_months(
    spark, feeds
):
    march_ts = to_epoch_seconds("1970-03-01")
    transfer_rows = [
        ("proxy", 0, 10),
        ("owner", 1, -3),
        ("proxy", march_ts, -9),
        ("orphan", 0, 0),
        ("unsized", 0, None),
    ]
    transfers = [
        make_event(str(row), row[1], account=row[0], size=row[2])
        for row in transfer_rows
    ]
    owners = [{"id": "proxy", "owner": "owner"}, {"id": "orphan", "owner": None}]
    assert collect_sorted_rows(
        owner_net_flows(
            spark, feeds(transfers=transfers * 2, account_owners=owners * 2)
        )
    ) == [
        ("orphan", date(1970, 1, 1), 1, 0, 0, 0),
        ("owner", date(1970, 1, 1), 2, 10, 3, 7),
        ("owner", date(1970, 3, 1), 1, 0, 9, -2),
    ]


def test_account_summary_uses_latest_orders_and_positions(spark, feeds):
    data_dir = feeds(
        trades=[
            make_event("1", 5, account="a", fees_paid=2),
            make_event("2", 9, account="a"),
            make_event("3", 1),
        ]
        * 2,
        transfers=[make_event("1", 0, account="A", size=-4)],
        futures_orders=[
            make_event(id, ts, account="a", status=status)
            for id, ts, status in [
                ("done", 0, "Pending"),
                ("done", 1, "Filled"),
                ("waits", 0, "Pending"),
            ]
        ],
        position_versions=[
            encode_row(id="p", block=block, account=account, is_open=True)
            for block, account in enumerate("zb")
        ],
    )
    assert collect_sorted_rows(adhoc_sql_account_summary(spark, data_dir)) == [
        ("A", 0, 0, None, -4, 0, 0),
        ("a", 2, 2, 9, 0, 1, 0),
        ("b", 0, 0, None, 0, 0, 1),
    ]
