import json
from bisect import bisect_left, bisect_right
from decimal import Decimal
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from perplake.functions.decoding import AMOUNT, BOOLEAN, HEX, INTEGER_TEXT
from perplake.plans.quality.pages import page_audit
from perplake.sources.call_results import (
    ResultField,
    ListOf,
    type_contract_results,
    decode_call_results,
)
from perplake.sources.chain import (
    get_latest_market_states,
    explode_market_entries,
    get_market_states,
)
from perplake.sources.feeds import CHAIN_BLOCKS, TRADES
from perplake.sources.keyset import (
    PageFetcher,
    PageRequest,
    find_boundaries,
    make_hash_boundaries,
    keyset_scan,
)
from perplake.sources.lists import QUEST_LIST, read_list
from perplake.sources.pages import (
    ACCOUNT_TRANSFERS,
    read_page_files,
    read_records_and_log_malformed,
)
from tests.builders import (
    amount,
    encode_row,
    make_df,
    hex_of,
    page,
    collect_sorted_rows,
)

# Synthetic response bodies, each malformed in a different way.
MALFORMED_BODIES = (
    "<html>502</html>",
    '{"accountTransfers": [{"id": "cut"}, {"id": "sho',
    '{"accountTransfers": [{"id": "unclosed"}]',
    '{"accountTransfers": [{"id": "trailing"}]} and more',
    '{"accountTransfers": [{"id": "extra brace"}]}}',
    '{"accountTransfers": [{"id": "trailing member"}]},"x":1',
    '{"accountTransfers": [{"id": "first value"}]} {"accountTransfers": []}',
    '{"accountTransfers": [{"id": "forged flag"}]},"complete":true}',
    '{},"content":{"accountTransfers": [{"id": "forged content"}]}',
    "{'accountTransfers': [{'id': 'single quotes'}]}",
    '{"accountTransfers": {"id": "no array"}}',
    '{"accountTransfers": null}',
    '{"errors": [{"message": "try again"}]}',
)


def test_deduplication_keeps_last_record_of_latest_page_without_merging_fields(
    spark, feeds, caplog
):
    pages = [
        page(
            30,
            "accountTransfers",
            [
                {"id": "a", "size": amount(2)},
                {"id": "a", "timestamp": "7"},
                {"size": "1"},
            ],
        ),
        page(
            20,
            "accountTransfers",
            [{"id": "b", "size": "bad", "extra": [1]}, {"id": "a", "size": amount(1)}],
        ),
        page(40, "accountTransfers", []),
        page(50, "balances", [{"id": "other entity"}]),
        *(
            page(page_id, "accountTransfers", body)
            for page_id, body in enumerate([*MALFORMED_BODIES, None])
        ),
    ]
    records_df = read_records_and_log_malformed(
        spark, feeds(feed_pages=pages), ACCOUNT_TRANSFERS
    )
    assert collect_sorted_rows(records_df, "id", "size", "ts", "page_id") == [
        ("a", None, 7, 30),
        ("b", None, None, 20),
    ]
    assert f"{len(MALFORMED_BODIES) + 1} broken pages" in caplog.text


def test_read_page_files_quarantines_malformed_pages(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    for page_id, body in enumerate(MALFORMED_BODIES):
        (landing_dir / f"{page_id}.json").write_text(body)
    for page_id in (99, 100):
        (landing_dir / f"{page_id}.json").write_text(
            json.dumps({"accountTransfers": [{"id": "a", "size": "-1"}]}, indent=2)
        )
    (landing_dir / "notes.txt").write_text("not a page")

    for _ in range(2):
        records_df = read_page_files(
            spark, str(landing_dir), ACCOUNT_TRANSFERS, str(tmp_path / "quarantine")
        )
        assert collect_sorted_rows(records_df) == [
            ("a", None, Decimal("-1E-18"), None, 100)
        ]
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "quarantine"))
        ) == list(enumerate(MALFORMED_BODIES))


def test_page_audit_counts_all_malformed_page_types(spark, feeds):
    bodies = [
        *MALFORMED_BODIES,
        None,
        [],
        [{"id": "a"}, {"id": "a"}, {"size": "1"}],
        [{"id": "a"}, {"id": "b"}],
    ]
    pages = [
        page(page_id, "accountTransfers", body) for page_id, body in enumerate(bodies)
    ]
    (audit,) = page_audit(
        spark, feeds(feed_pages=[*pages, page(99, "stakers", "0xa,1")])
    ).collect()
    assert audit.asDict() == {
        "entity": "accountTransfers",
        "pages": len(bodies),
        "broken_pages": len(MALFORMED_BODIES) + 1,
        "empty_pages": 1,
        "elements": 5,
        "keyless_elements": 1,
        "records": 2,
        "largest_page": 3,
    }


def test_csv_lists_skip_headers_and_blank_lines(spark, feeds):
    header = "account,volume,trades,liquidations,pnl,pnl_pct"
    pages = [
        page(1, "questList", f'{header}\r\n 0xA ,1.5,x\r\n\r\n"0xB,,2\n'),
        page(2, "questList", f"{header}\n,3"),
    ]
    lines_df = read_list(
        spark, feeds(feed_pages=[*pages, page(3, "questList", None)]), QUEST_LIST
    )
    assert collect_sorted_rows(
        lines_df, "page_id", "line", "account", "volume", "trades", "bad_values"
    ) == [
        (1, 1, " 0xA ", Decimal("1.5"), None, 1),
        (1, 3, '"0xB', None, 2, 0),
        (2, 1, None, 3, None, 0),
    ]


def test_market_states_keep_last_entry_per_market(spark, feeds):
    markets = [
        encode_row(asset="ETH", price=1),
        None,
        encode_row(asset="0x455448", price=2),
        encode_row(asset="0xzz", price=3),
    ]
    headers = [
        {"block": 1, "ts": 1, "markets": markets},
        {"block": 2, "ts": 2, "markets": []},
        {"block": 3, "ts": 3},
    ]
    blocks_df = CHAIN_BLOCKS.raw(spark, feeds(chain_blocks=headers))
    assert collect_sorted_rows(explode_market_entries(blocks_df), "entry", "price") == [
        (0, 1),
        (1, None),
        (2, 2),
        (3, 3),
    ]
    assert (
        collect_sorted_rows(get_market_states(blocks_df, "price"))
        == collect_sorted_rows(get_latest_market_states(blocks_df, "price"))
        == [(1, 1, "ETH", 2)]
    )


def test_decode_call_results_supports_arbitrary_schema(spark):
    result_schema = [
        ResultField(None, HEX),
        ResultField(
            "legs",
            ListOf(
                [ResultField("size", AMOUNT), ResultField(None, ListOf(INTEGER_TEXT))]
            ),
        ),
    ]
    result_schema.append(ResultField("ok", BOOLEAN, optional=True))
    results = [
        [hex_of("ETH"), [[amount(2), ["1", "x"]], None, []], True],
        ["0x", []],
        [None],
        None,
    ]
    calls_df = make_df(
        spark,
        "id int, result string",
        [(call_id, json.dumps(result)) for call_id, result in enumerate(results)],
    )
    decoded = [
        row.asDict(recursive=True)
        for row in decode_call_results(calls_df, result_schema)
        .orderBy("id")
        .drop("id")
        .collect()
    ]
    legs = [{"size": 2, "field_1": [1, None]}, None, {"size": None, "field_1": None}]
    assert decoded == [
        {"field_0": "ETH", "legs": legs, "ok": True, "incomplete": False},
        {"field_0": "", "legs": [], "ok": None, "incomplete": False},
        *[{"field_0": None, "legs": None, "ok": None, "incomplete": True}] * 2,
    ]


def test_incomplete_position_results_are_kept_and_logged(spark, feeds, caplog):
    calls = [{"id": "7,0xa,0xm", "result": [["1"], amount(5)]}, {"id": "lonely"}]
    decoded_df = type_contract_results(
        spark, feeds(feed_pages=[page(1, "positionCalls", calls)])
    )
    assert collect_sorted_rows(
        decoded_df, "block", "market", "pos.id", "notional_value"
    ) == [(None, None, None, None), (7, "0xm", 1, 5)]
    assert "2 contract results are null or short" in caplog.text


REMOTE_IDS = (
    "",
    " ",
    "0x",
    "0x00",
    "0x80000000",
    "0x80000000-1",
    "0xff",
    "Z",
    "é",
    "\U0001f600",
    *map(str, range(25)),
)


def make_trades_fetcher(short_pages: bool = False):
    """Return a fetcher over rows that share one timestamp, plus two rows outside the requested time range."""
    rows = [
        *({"id": id, "ts": 5, "size": "1"} for id in REMOTE_IDS),
        {"id": "early", "ts": 4},
        {"id": "late", "ts": 6},
    ]

    def fetch(request):
        if (request.fields, request.from_cursor, request.through_cursor) != (
            ("id", "size"),
            5,
            5,
        ):
            raise ValueError(f"unexpected {request}")
        matching_rows = [
            {name: row.get(name) for name in request.fields}
            for row in sorted(rows, key=lambda row: row["id"])
            if request.from_cursor <= row[request.cursor] <= request.through_cursor
            and (request.from_id is None or row["id"] >= request.from_id)
            and (request.before_id is None or row["id"] < request.before_id)
            and (request.after_id is None or row["id"] > request.after_id)
        ]
        return matching_rows[: 1 if short_pages else request.limit]

    return fetch


@pytest.mark.parametrize(
    ("boundaries", "page_size", "short_pages"),
    [
        (None, 1000, False),
        ([], 1, False),
        (["é", "", "1", "1"], 3, False),
        (make_hash_boundaries(2), 5, True),
    ],
)
def test_keyset_scan_reads_every_row_once(spark, boundaries, page_size, short_pages):
    fetch = make_trades_fetcher(short_pages)
    df = keyset_scan(
        spark,
        TRADES,
        fetch,
        ["size"],
        from_cursor=5,
        through_cursor=5,
        boundaries=boundaries,
        page_size=page_size,
    )
    assert collect_sorted_rows(df) == [(id, "1") for id in sorted(REMOTE_IDS)]


def test_keyset_scan_fails_when_pagination_does_not_advance(spark):
    with pytest.raises(PythonException, match="did not advance"):
        keyset_scan(
            spark, TRADES, lambda request: [{"id": "stuck"}], boundaries=[]
        ).collect()


def make_id_fetcher(ids: list[str]) -> PageFetcher:
    """Return a fetcher over sorted ids that sets each row's `ts` to the calling task's attempt ID."""

    def fetch(request):
        start = bisect_left(ids, request.from_id or "")
        if request.after_id is not None:
            start = max(start, bisect_right(ids, request.after_id))
        stop = (
            len(ids)
            if request.before_id is None
            else bisect_left(ids, request.before_id)
        )
        task_id = TaskContext.get() and TaskContext.get().taskAttemptId()
        return [
            {"id": id, "ts": task_id}
            for id in ids[start : min(stop, start + request.limit)]
        ]

    return fetch


ID_FORMATS = {
    "decimal": str,
    "one prefix": lambda number: f"0x{'ab' * 20}-{number:09d}",
    "mostly one prefix": lambda number: "0x7f3" * (number % 10 > 0)
    + sha1(b"%d" % number).hexdigest(),
    "chinese": lambda number: f"{chr(0x4E00 + number % 9_973)}{number}",
}


@pytest.mark.parametrize("shape", ID_FORMATS)
def test_keyset_scan_without_boundaries_limits_task_skew_to_2x(spark, shape, caplog):
    ids = sorted(map(ID_FORMATS[shape], range(20_000)))
    df = keyset_scan(
        spark, TRADES, make_id_fetcher(ids), ["ts"], page_size=100, tasks=8
    )
    assert collect_sorted_rows(df, "id") == list(zip(ids))
    assert (
        max(count for _, count in df.groupBy("ts").count().collect())
        <= 2 * len(ids) / 8
    )
    assert caplog.text.count("after wave") <= 7


@given(st.sets(st.text("\0ab\ud7ff\ue000\U0010ffff", max_size=4)), st.integers(1, 12))
def test_find_boundaries_yields_requested_number_of_non_empty_partitions(
    ids, num_partitions
):
    fetch = make_id_fetcher(sorted(ids))
    full_range = PageRequest(("id",), 10_000)
    pages = [
        fetch(partition)
        for partition in full_range.cut_at(
            find_boundaries(fetch, full_range, num_partitions)
        )
    ]
    assert [row["id"] for page in pages for row in page] == sorted(ids)
    assert sum(map(bool, pages)) == min(num_partitions, len(ids))
