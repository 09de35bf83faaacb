from datetime import date
from decimal import Decimal

from perplake.functions.periods import DAY, HOUR
from perplake.plans.quality.feeds import (
    REJECT_SCHEMA,
    cursor_miss_audit,
    decode_rejects,
    find_rejects,
    key_audit,
    market_key_directory,
)
from perplake.plans.quality.reconciliation import (
    position_continuity_audit,
    reconcile_account_stats,
    reconcile_trade_feeds,
)
from perplake.plans.quality.totals import reconcile_daily_totals, reconcile_margin_flows
from perplake.sinks.stored_table import StoredTable
from tests.builders import (
    encode_row,
    make_event,
    make_df,
    hex_of,
    page,
    read_csv_report,
    collect_sorted_rows,
)


def test_missing_columns_are_logged_and_skipped(spark, caplog):
    raw_df = make_df(
        spark,
        "id string, size string",
        [("a", "1e3"), ("a", "1e3"), ("b", None), ("c", "7")],
    )
    assert collect_sorted_rows(find_rejects(raw_df, ["size", "price"], ["asset"])) == [
        ("a", "size", "1e3", "amount", 2)
    ]
    assert "column price" in caplog.text
    assert "column asset" in caplog.text
    assert find_rejects(raw_df, ["price"], []).isEmpty()


def test_quarantine_table_contains_only_latest_rejects(spark, feeds, tmp_path):
    for id in ("earlier", "later"):
        decode_rejects(
            spark, feeds(transfers=[make_event(id, 0, asset="0xff")]), str(tmp_path)
        )
    quarantine = StoredTable(spark, str(tmp_path / "rejects"), REJECT_SCHEMA)
    assert collect_sorted_rows(quarantine.read()) == [
        ("transfers", "later", "asset", "0xff", "hex", 1)
    ]


def test_reconciles_trade_feeds_at_full_precision(spark, feeds, tmp_path):
    old_trades = [
        {"id": "changed", "feesPaid": "1" + "0" * 37},
        {"id": "same"},
        {"id": "only_old", "feesPaid": "5"},
    ]
    new_trades = [
        make_event("changed", 0, fees_paid="1" + "0" * 36 + "1"),
        make_event("same", 0, fees_paid="bad"),
        make_event("only_new", 0),
    ]
    comparison_df = reconcile_trade_feeds(
        spark,
        feeds(feed_pages=[page(1, "oldTrades", old_trades)], trades=new_trades),
        str(tmp_path),
    )
    assert all(row.id == row.status for row in comparison_df.collect())
    assert collect_sorted_rows(comparison_df, "fee_diff") == [
        (None,),
        (None,),
        (None,),
        (Decimal("1E-18"),),
    ]
    assert read_csv_report(tmp_path / "feed_totals") == [
        {
            "feed": "old",
            "rows": "3",
            "fees_paid": "10000000000000000000.000000000000000005",
        },
        {
            "feed": "new",
            "rows": "3",
            "fees_paid": "10000000000000000000.000000000000000001",
        },
    ]


def test_continuity_audit_flags_only_positions_with_missing_fills(spark, feeds):
    fills = [
        ("whole", 0, 2, 5),
        ("whole", 0, 3, 3),
        ("whole", 1, 1, None),
        ("gap", 0, 1, 1),
        ("gap", 5, 1, 4),
        ("gap", 6, -4, 0),
    ]
    trades = [
        make_event(
            str(i), ts, position_id=position_id, size=size, position_size=size_after
        )
        for i, (position_id, ts, size, size_after) in enumerate(fills)
    ]
    assert collect_sorted_rows(
        position_continuity_audit(spark, feeds(trades=trades))
    ) == [("gap", 3, 2, 5, 2)]


def test_key_audit_distinguishes_duplicates_from_changes_without_decoding(spark, feeds):
    orders = [
        *[make_event("copied", 0)] * 3,
        make_event("respelt", 0, size="1"),
        make_event("respelt", 0, size="01"),
    ]
    orders.append(make_event("Copied", 0))
    data_dir = feeds(
        futures_orders=orders, trades=[make_event("a", 0), make_event("b", 0)]
    )
    stats_by_table = {
        table: stats for table, *stats in key_audit(spark, data_dir).collect()
    }
    assert stats_by_table.pop("futures_orders") == [6, 4, 3, 2, 1, 3, False]
    assert stats_by_table.pop("trades") == [2, 2, 2, 0, 0, 1, True]
    assert list(stats_by_table.values()) == [[0, 0, 0, 0, 0, 0, True]] * 4


def test_key_directory_counts_encodings_across_feeds_and_ids_per_feed(spark, feeds):
    data_dir = feeds(
        trades=[make_event(key, 0, market_key=key) for key in ("0x4b", "0x4B", "0x4")]
        * 2,
        futures_orders=[
            make_event("a", ts, market_key=key)
            for ts, key in enumerate(["0x4b", "K", "x" * 33])
        ],
    )
    directory_df = market_key_directory(spark, data_dir)
    assert collect_sorted_rows(directory_df) == [
        ("K", hex_of("K"), 3, 2, 1, 0),
        ("x" * 33, None, 1, 0, 1, 0),
    ]


def test_cursor_audit_flags_only_rows_strictly_older_than_previous_days_cursor(
    spark, feeds
):
    first_day_events = [make_event("a", 100, 100.9), make_event("same day", 5, DAY - 1)]
    later_events = [
        make_event("on the cursor", 100, DAY),
        make_event("behind", 99, DAY),
        make_event("still behind", 99, 3 * DAY + 0.5),
    ]
    assert collect_sorted_rows(
        cursor_miss_audit(
            spark, feeds(transfers=[*first_day_events, *later_events] * 2)
        )
    ) == [
        ("transfers", date(1970, 1, 1), None, 2, 0, DAY - 6),
        ("transfers", date(1970, 1, 2), 100, 2, 1, DAY - 99),
        ("transfers", date(1970, 1, 4), 100, 1, 1, 3 * DAY - 99),
    ]


def test_reconciles_latest_account_stats_with_trades_at_full_precision(spark, feeds):
    epsilon = Decimal("1E-18")
    counters = [
        ("agrees", 1, 9, 9),
        ("agrees", 2, 1, 2),
        ("is off", 1, 1, 2 + epsilon),
        ("idle", 1, None, None),
    ]
    stats = [
        encode_row(
            id=account, account=account, block=b, total_trades=count, fees_paid=fees
        )
        for account, b, count, fees in counters
    ]
    trades = [
        make_event(account, 0, account=account, fees_paid=2)
        for account in ("agrees", "is off")
    ]
    trades.append(
        make_event("x", 0, account="uncounted", order_type="Liquidation", pnl=-5)
    )
    assert collect_sorted_rows(
        reconcile_account_stats(spark, feeds(stat_versions=stats, trades=trades * 2))
    ) == [
        ("agrees", "match", 0, 0, 0, 0),
        ("idle", "only_stats", 0, 0, 0, 0),
        ("is off", "differs", 0, 0, epsilon, 0),
        ("uncounted", "only_trades", -1, -1, 0, 5),
    ]


def test_reconciles_only_all_market_daily_totals_with_trades(spark, feeds):
    bucket_keys = [
        ("v2", DAY, "0x"),
        ("v2", DAY, "ETH"),
        ("v2", HOUR, "0x"),
        ("v3", DAY, "0x"),
    ]
    buckets = [
        encode_row(
            id=str(k), feed=k[0], period=k[1], asset=k[2], ts=0, trades=3, volume=40
        )
        for k in bucket_keys
    ]
    trades = [
        make_event("a", DAY - 1, size=-2, price=5),
        make_event("b", DAY, size=1, price=None),
    ]
    assert collect_sorted_rows(
        reconcile_daily_totals(
            spark, feeds(aggregate_stats=buckets * 2, trades=trades * 2)
        )
    ) == [
        (date(1970, 1, 1), 3, 1, 40, 10, 0.25),
        (date(1970, 1, 2), 0, 1, 0, 0, None),
    ]


def test_reports_mismatches_between_margin_counters_and_transfers(spark, feeds):
    counters = [("agrees", 1, 1, 0), ("agrees", 2, 5, 2), ("overstates", 1, 9, None)]
    margins = [
        encode_row(
            id=account, account=account, market="m", block=b, deposits=d, withdrawals=w
        )
        for account, b, d, w in counters
    ]
    flows = [
        ("agrees", 5),
        ("agrees", -2),
        ("overstates", 5),
        ("uncounted", -1),
        (None, 7),
    ]
    transfers = [
        make_event(str(flow), 0, account=flow[0], market="m", size=flow[1])
        for flow in flows
    ]
    assert collect_sorted_rows(
        reconcile_margin_flows(
            spark, feeds(margin_versions=margins, transfers=transfers * 2)
        )
    ) == [
        ("overstates", "m", 4, 0),
        ("uncounted", "m", 0, -1),
    ]
