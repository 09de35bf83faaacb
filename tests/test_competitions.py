from datetime import date

import pytest

from perplake.plans.competitions.leaderboards import (
    competition_leaderboard,
    cross_margin_leaderboard,
    margin_leaderboard,
)
from perplake.plans.competitions.quests import cross_margin_quest, quest_eligibility
from perplake.plans.competitions.weekly import weekly_leaderboards
from tests.builders import (
    amount,
    to_epoch_seconds,
    encode_row,
    page,
    read_csv_report,
    read_json_report,
    collect_sorted_rows,
)

START, END = 10, 20
DATES = (date(2022, 8, 16), date(2022, 8, 23))
BLOCK_HEADERS = [
    {"block": START, "ts": to_epoch_seconds("2022-08-16")},
    {"block": END, "ts": to_epoch_seconds("2022-08-23")},
]


def stats(account: str, block: int, trades: int, volume: int) -> dict:
    return encode_row(
        id=account,
        account=account,
        block=block,
        total_trades=trades,
        total_volume=volume,
        cross_margin_volume=volume,
    )


def margin(
    account: str, block: int, balance: int, deposits: int = 0, withdrawals: int = 0
) -> dict:
    return encode_row(
        id=account,
        account=account,
        block=block,
        ts=0,
        margin=balance,
        deposits=deposits,
        withdrawals=withdrawals,
    )


@pytest.fixture
def contest(feeds) -> str:
    """Write competition feeds and return their directory.

    Includes an existing trader with two open positions, two new traders with equal returns, and an inactive account.
    """
    return feeds(
        chain_blocks=BLOCK_HEADERS,
        stat_versions=[
            stats("veteran", START, 1, 10),
            stats("veteran", END, 4, 109),
            stats("new", END, 1, 98),
            stats("twin", END, 1, 100),
            stats("silver", END, 1, 50_001),
            stats("gold", END, 1, 250_001),
            stats("idle", START, 1, 500),
        ],
        margin_versions=[
            margin("veteran", START, 1000, 1000),
            margin("veteran", END, 1500, 1200, 100),
            margin("new", END, 150, 100),
            margin("twin", END, 250, 200),
            margin("idle", START, 5),
        ],
        position_versions=[
            {
                "id": market,
                "block": 1,
                "ts": 0,
                "account": "veteran",
                "market": market,
                "is_open": True,
            }
            for market in "xy"
        ],
        position_details=[
            encode_row(block=START, market="x", account="veteran", profit_loss=30),
            encode_row(block=START, market="y", account="veteran", profit_loss=20),
            encode_row(
                block=END,
                market="x",
                account="veteran",
                profit_loss=20,
                accrued_funding=-10,
            ),
        ],
    )


def test_competition_leaderboard_includes_unrealized_pnl_and_ranks_within_tiers(
    spark, contest, tmp_path, caplog
):
    competition_leaderboard(spark, contest, str(tmp_path))
    columns = ("account", "tier", "rank", "pnl", "pnl_pct")
    assert [
        tuple(map(record.get, columns))
        for record in read_json_report(tmp_path / "leaderboard")
    ] == [
        ("silver", "silver", 1, 0, 0),
        ("gold", "gold", 1, 0, 0),
        ("veteran", "bronze", 1, 360, 0.288),
        ("new", "bronze", 2, 50, 0.1),
        ("twin", "bronze", 2, 50, 0.1),
    ]
    assert "1 open positions have no mark" in caplog.text
    unmarked_positions = read_csv_report(tmp_path / "unmarked_positions")
    assert unmarked_positions == [
        {"snapshot_block": str(END), "market": "y", "account": "veteran"}
    ]


def test_margin_leaderboard_requires_both_snapshots_and_is_sorted(spark, contest):
    leaderboard_rows = margin_leaderboard(spark, contest, START, END).collect()
    assert list(map(tuple, leaderboard_rows)) == [
        ("veteran", 400, pytest.approx(1 / 3)),
        ("idle", 0, 0),
    ]


def test_quest_minimum_volume_is_inclusive(spark, contest, tmp_path):
    quest_eligibility(spark, contest, str(tmp_path), start_block=START)
    assert [row["account"] for row in read_csv_report(tmp_path / "quest")] == [
        "veteran",
        "twin",
        "gold",
        "silver",
    ]


def test_owner_with_two_proxies_is_ranked_once(spark, feeds, tmp_path):
    def make_proxy_transfer(ts: int, size: int) -> dict:
        return {
            "id": str(ts),
            "abstractAccount": "p2",
            "timestamp": str(ts),
            "size": amount(size),
        }

    def make_free_margin(block: int, balance: int) -> dict:
        return {
            "id": str(block),
            "block": str(block),
            "abstractAccount": "p1",
            "freeMargin": amount(balance),
        }

    transfers = [
        (to_epoch_seconds("2022-08-16"), 500),
        (to_epoch_seconds("2022-08-23"), -100),
        (to_epoch_seconds("2022-08-23", 1), 7),
    ]
    data_dir = feeds(
        chain_blocks=BLOCK_HEADERS,
        account_owners=[
            {"id": proxy, "owner": "owner"} for proxy in ("p1", "p2", "p2")
        ],
        stat_versions=[
            stats("owner", START, 1, 0),
            stats("owner", END, 2, 250),
            stats("small", END, 1, 249),
        ],
        margin_versions=[
            margin("p1", START, 400),
            margin("p2", END, 500),
            margin("owner", END, 9999),
        ],
        feed_pages=[
            page(
                1,
                "accountTransfers",
                [make_proxy_transfer(*transfer) for transfer in transfers],
            ),
            page(
                2,
                "freeMargins",
                [
                    make_free_margin(START, 100),
                    make_free_margin(END - 1, 7),
                    make_free_margin(END, 200),
                ],
            ),
        ],
    )
    leaderboard_df = cross_margin_leaderboard(spark, data_dir, str(tmp_path), DATES)
    assert collect_sorted_rows(
        leaderboard_df, "competition", "account", "pnl", "pnl_pct"
    ) == [(1, "owner", 200, 0.2)]
    assert [
        record["account"] for record in read_json_report(tmp_path / "competition_1")
    ] == ["owner"]


def test_quest_preserves_rows_and_order_of_previous_reward_list(
    spark, feeds, tmp_path, caplog
):
    pnl_by_owner = {"0xab": 9, "low": 1, "high": 2}
    header = "account,volume,trades,liquidations,pnl,pnl_pct\n"
    data_dir = feeds(
        chain_blocks=BLOCK_HEADERS,
        account_owners=[
            {"id": f"{owner}-proxy", "owner": owner} for owner in pnl_by_owner
        ],
        stat_versions=[
            stats(owner, END, 1, 99) for owner in (*pnl_by_owner, "no margin")
        ],
        margin_versions=[
            margin(f"{owner}-proxy", END, pnl) for owner, pnl in pnl_by_owner.items()
        ],
        feed_pages=[
            page(10, "questList", f"{header}z,1,1,0,1,5"),
            page(9, "questList", f"{header}z,1,1,0,1,1\n 0xAB,1"),
        ],
    )
    cross_margin_quest(spark, data_dir, str(tmp_path), start_block=START)
    report_rows = read_csv_report(tmp_path / "cross_margin_quest")
    assert [row["account"] for row in report_rows] == ["z", " 0xAB", "z", "high", "low"]
    assert "from 3 to 5 rows" in caplog.text


def test_quest_output_can_be_used_as_previous_reward_list(spark, contest, tmp_path):
    first_quest_df = quest_eligibility(spark, contest, str(tmp_path), start_block=START)
    second_quest_df = cross_margin_quest(
        spark, contest, str(tmp_path), START, 1, earlier_list=str(tmp_path / "quest")
    )
    assert collect_sorted_rows(
        second_quest_df.filter("source = 'earlier'"), *first_quest_df.columns
    ) == collect_sorted_rows(first_quest_df)
    report_rows = read_csv_report(tmp_path / "cross_margin_quest")
    assert [row["account"] for row in report_rows] == [
        "veteran",
        "twin",
        "gold",
        "silver",
        "new",
    ]


def test_weekly_leaderboards_start_on_monday_use_dense_rank_and_track_account_changes(
    spark, feeds
):
    monday_ts = to_epoch_seconds("2023-01-09")
    changes = [
        ("a", 1, -1, "proxy", 1_100, 1_000),
        ("b", 1, -1, "b", 150, 100),
        ("c", 1, -1, "c", 100, 100),
    ]
    changes += [
        ("a", 2, 0, "proxy", 1_650, 1_000),
        ("b", 2, 0, "c", 150, 100),
        ("d", 2, 0, "b", 0, 0),
    ]
    versions = [
        encode_row(
            id=id,
            block=block,
            ts=monday_ts + offset_seconds,
            account=account,
            margin=margin,
            deposits=deposits,
        )
        for id, block, offset_seconds, account, margin, deposits in changes
    ]
    leaderboards_df = weekly_leaderboards(
        spark,
        feeds(margin_versions=versions, account_owners=[{"id": "proxy", "owner": "a"}]),
    )
    assert collect_sorted_rows(leaderboards_df) == [
        (date(2023, 1, 2), "a", 100, 0.1, 1),
        (date(2023, 1, 2), "b", 50, 0.1, 1),
        (date(2023, 1, 2), "c", 0, 0, 2),
        (date(2023, 1, 9), "a", 550, 0.5, 1),
        (date(2023, 1, 9), "b", -50, -0.1, 3),
        (date(2023, 1, 9), "c", 50, 0.1, 2),
    ]
