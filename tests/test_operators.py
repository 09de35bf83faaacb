"""Compare each operator with a brute-force reference on small random datasets with ties, nulls and key skew."""

from bisect import bisect_right
from collections import defaultdict
from decimal import Decimal
from itertools import batched, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from perplake.functions.periods import DAY, WEEK
from perplake.operators import joins
from perplake.operators.components import connected_components
from perplake.operators.crossings import with_first_crossing
from perplake.operators.distinct import count_daily_distinct_accounts
from perplake.operators.joins import (
    band_join,
    join_null_safe,
    nearest_join,
    resolve_owner_or_drop,
    resolve_owner,
    salted_lookup_join,
    bloom_lookup_join,
)
from perplake.operators.ranking import exact_median, with_dense_rank
from perplake.operators.reshape import get_last_rows, pivot_assets, unpivot_assets
from perplake.operators.running import (
    as_of_join,
    to_balance_changes,
    with_running_aggregates,
)
from perplake.operators.sessions import aggregate_activity_spans, with_session_start
from perplake.operators.versions import (
    bucket_blocks,
    get_latest_records,
    snapshot_at,
    snapshot_diff,
    snapshots_at,
    snapshots_at_block_table,
    upsert,
)
from tests.builders import make_df, collect_sorted_rows


@pytest.fixture
def dice() -> Random:
    return Random(3)


def random_skewed_key(dice: Random) -> str:
    return dice.choice("aaaabcde")


def generate_key_timestamps(dice: Random, count: int) -> list[tuple[str, int]]:
    """Return sorted, distinct (key, timestamp) pairs clustered around week boundaries."""
    return sorted(
        {
            (random_skewed_key(dice), dice.randint(-3, 8) * WEEK + dice.randint(-2, 2))
            for _ in range(count)
        }
    )


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    versions = make_df(
        spark,
        "id string, block int, size int",
        [("a", 1, 5), ("a", 2, None), ("a", 2, None), ("b", 1, 7)],
    )
    assert collect_sorted_rows(get_latest_records(versions, ["id"], ["block"])) == [
        ("a", 2, None),
        ("b", 1, 7),
    ]


def test_closed_position_stays_closed_in_later_snapshots(spark):
    versions = make_df(
        spark,
        "id string, block bigint, is_open boolean",
        [("p", 10, True), ("p", 20, False)],
    )
    assert [
        snapshot_at(versions, block).filter("is_open").count() for block in (5, 15, 20)
    ] == [0, 1, 0]


def test_snapshots_at_multiple_blocks(spark, dice):
    versions = {(random_skewed_key(dice), dice.randint(1, 30)) for _ in range(40)}
    blocks = [25, 0, 7, 8, 7, 100]
    expected = [
        (
            key,
            snapshot_block,
            max(block for k, block in versions if k == key and block <= snapshot_block),
        )
        for key, snapshot_block in sorted(
            {(k, b) for k, block in versions for b in blocks if block <= b}
        )
    ]
    versions_df = make_df(spark, "id string, block bigint", [*versions, *versions])
    assert (
        collect_sorted_rows(
            snapshots_at(versions_df, blocks), "id", "snapshot_block", "block"
        )
        == expected
    )
    assert snapshots_at(versions_df, []).count() == 0
    snapshots_df = snapshots_at_block_table(
        versions_df, make_df(spark, "block bigint", zip([*blocks, *blocks, None]))
    )
    assert (
        collect_sorted_rows(snapshots_df, "id", "snapshot_block", "block") == expected
    )


def test_snapshot_diff_treats_missing_side_as_zero(spark):
    snapshots = make_df(
        spark,
        "snapshot_block bigint, account string, margin int",
        [
            (1, "a", 5),
            (1, "a", 1),
            (2, "a", None),
            (2, "b", 3),
            (3, "b", 4),
            (1, None, 9),
        ],
    )
    assert collect_sorted_rows(
        snapshot_diff(snapshots, {1: (1, 2), 2: (2, 3)}, "account", ["margin"])
    ) == [
        (1, "a", 6, 0, True),
        (1, "b", 0, 3, False),
        (2, "a", 0, 0, False),
        (2, "b", 3, 4, True),
    ]


def test_upsert_updates_and_inserts(spark):
    existing = make_df(spark, "id string, value int", [("a", 1), ("b", 2)])
    updates = make_df(spark, "id string, value int", [("b", None), ("c", 4)])
    assert collect_sorted_rows(upsert(existing, updates, ["id"])) == [
        ("a", 1),
        ("b", None),
        ("c", 4),
    ]


def test_running_aggregates_carry_across_time_buckets(spark, dice):
    rows = [
        (key, ts, dice.randint(-5, 5), dice.choice([None, None, None, ts]))
        for key, ts in generate_key_timestamps(dice, 150)
    ]
    expected, sums, latest = [], defaultdict(int), {}
    for key, ts, step, mark in rows:
        sums[key] += step
        latest[key] = latest.get(key) if mark is None else mark
        expected.append((key, ts, sums[key], latest[key]))
    df = make_df(spark, "key string, ts bigint, step bigint, mark bigint", rows)
    result = with_running_aggregates(
        df, ["key"], sums={"level": "step"}, latest={"last_mark": "mark"}
    )
    assert collect_sorted_rows(result, "key", "ts", "level", "last_mark") == expected


def test_as_of_join_matches_inequality_join(spark, dice):
    events = [
        (key, ts, dice.randint(1, 9)) for key, ts in generate_key_timestamps(dice, 60)
    ]
    probes = sorted(2 * [*generate_key_timestamps(dice, 60), ("unknown", 0)])
    result = as_of_join(
        make_df(spark, "key string, ts bigint", probes),
        make_df(spark, "key string, ts bigint, size bigint", events),
        ["key"],
        sums=["size"],
    )
    assert collect_sorted_rows(result) == [
        (key, ts, sum(size for k, t, size in events if k == key and t <= ts) or None)
        for key, ts in probes
    ]


def test_balance_changes_sum_to_running_balance(spark, dice):
    def random_amount() -> Decimal:
        return Decimal(dice.randint(-(10**19), 10**19)).scaleb(-18)

    events = [
        (key, ts, dice.choice([None, None, random_amount()]), random_amount())
        for key, ts in generate_key_timestamps(dice, 150)
    ]
    schema = "key string, ts bigint, reset decimal(38,18), added decimal(38,18)"
    changes = to_balance_changes(make_df(spark, schema, events), ["key"]).collect()
    balances = defaultdict(Decimal)
    for key, ts, reset, added in events:
        balances[key] = (balances[key] if reset is None else reset) + added
        assert (
            sum(row.change for row in changes if row.key == key and row.ts <= ts)
            == balances[key]
        )
    assert {(row.key, row.ts) for row in changes} == {event[:2] for event in events}


def test_dense_rank_handles_extreme_magnitudes(spark, dice):
    extremes = [
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1e-13,
        0.1,
        0.10000000000000002,
        1e300,
        -1e300,
    ]
    scores = [*extremes, *(dice.gauss(0, 1) for _ in range(40))]
    rows = [
        (number, dice.choice("aab"), dice.choice([0.0, *dice.choices(scores, k=2)]))
        for number in range(300)
    ]
    ranked = with_dense_rank(
        make_df(spark, "number int, tier string, score double", rows), ["tier"], "score"
    )
    assert collect_sorted_rows(ranked, "number", "rank") == [
        (number, len({s for _, t, s in rows if t == tier and s >= score}))
        for number, tier, score in rows
    ]


def test_exact_median(spark, dice):
    groups = [None, *range(25)]
    weights = {
        (
            dice.choice(groups),
            dice.choice([-9, 0, 1, 2, 700, 701, 10**9]),
        ): dice.randint(1, 3)
        for _ in range(70)
    }
    values_by_group = defaultdict(list)
    for (group, value), weight in weights.items():
        values_by_group[group] += [value] * weight
    df = make_df(
        spark,
        "market int, wait bigint, orders bigint",
        [(*key, weight) for key, weight in weights.items()],
    )
    medians = dict(exact_median(df, ["market"], "wait", "orders").collect())
    assert medians == {
        group: median(values) for group, values in values_by_group.items()
    }


@pytest.fixture
def two_sides(spark, dice):
    def make_join_side(name: str):
        rows = [
            (row_id, dice.choice(["a", "a", "b", None]), dice.randint(-40, 40))
            for row_id in range(50)
        ]
        return rows, make_df(
            spark, f"{name}_id int, key string, {name}_ts bigint", rows
        )

    return make_join_side("left"), make_join_side("right")


@pytest.mark.parametrize("tile_rows", [2, 1_000])
@pytest.mark.parametrize("band", [(-3, 3), (0, 10), (0, 0)])
def test_band_join_returns_each_pair_once(two_sides, band, tile_rows):
    (left_rows, left_df), (right_rows, right_df) = two_sides
    pairs = band_join(
        left_df, right_df, ["key"], ("left_ts", "right_ts"), band, tile_rows
    )
    assert collect_sorted_rows(pairs, "left_id", "right_id") == [
        (a, b)
        for a, key, ts in left_rows
        for b, k, t in right_rows
        if key and k == key and band[0] <= t - ts <= band[1]
    ]


def test_nearest_join_picks_nearest_and_breaks_ties_by_lowest_id(two_sides):
    (left_rows, left_df), (right_rows, right_df) = two_sides
    matched = nearest_join(
        left_df, right_df, ["key"], ("left_ts", "right_ts"), 3, ("left_id", "right_id")
    )
    assert collect_sorted_rows(matched, "left_id", "right_id") == [
        (
            a,
            min(
                (
                    (abs(t - ts), b)
                    for b, k, t in right_rows
                    if key and k == key and abs(t - ts) <= 3
                ),
                default=(0, None),
            )[1],
        )
        for a, key, ts in left_rows
    ]


def test_null_safe_join_matches_nulls(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3)])
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, 1, 3),
        ("x", 2, None),
    ]


def test_owner_resolution_is_not_transitive(spark):
    owners = make_df(
        spark,
        "id string, owner string",
        [("proxy", "middle"), ("middle", "top"), ("orphan", None)],
    )
    accounts = make_df(spark, "account string", zip(["proxy", "orphan", "direct"]))
    assert collect_sorted_rows(resolve_owner(accounts, owners)) == [
        ("direct",),
        ("middle",),
        ("orphan",),
    ]
    assert collect_sorted_rows(resolve_owner_or_drop(accounts, owners)) == [("middle",)]


def test_session_gap_threshold_is_inclusive(spark):
    events = make_df(
        spark,
        "key string, ts bigint",
        [*(("a", ts) for ts in (0, 9, 19, 29, 40, 41, 52)), ("b", 45)],
    )
    sessionized = with_session_start(
        aggregate_activity_spans(events, ["key"], 10), ["key"], 10
    )
    sessions = sessionized.groupBy("key", "session_start").agg(F.max("end_ts"))
    assert collect_sorted_rows(sessions) == [
        ("a", 0, 29),
        ("a", 40, 41),
        ("a", 52, 52),
        ("b", 45, 45),
    ]


def test_daily_distinct_accounts(spark):
    events = [
        ("a", 0),
        ("a", 1),
        ("b", DAY - 1),
        ("b", 2 * DAY),
        ("c", 2 * DAY),
        ("a", 3 * DAY),
        (None, 4 * DAY),
    ]
    counts = count_daily_distinct_accounts(
        make_df(spark, "account string, ts bigint", events)
    )
    assert collect_sorted_rows(counts) == [(0, 2, 2), (2 * DAY, 2, 3), (3 * DAY, 1, 3)]


@pytest.mark.parametrize("max_lookup_bytes", [-1, joins.MAX_LOOKUP_BYTES])
def test_connected_components_on_path_star_and_cycle_graphs(
    spark, dice, monkeypatch, max_lookup_bytes
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", max_lookup_bytes)
    nodes = [f"n{number:03d}" for number in dice.sample(range(1000), 300)]
    path = nodes[:200]
    star = nodes[200:295]
    cycle = nodes[295:]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise([*cycle, cycle[0]]),
    ]
    components = connected_components(make_df(spark, "a string, b string", edges))
    assert collect_sorted_rows(components) == sorted(
        (node, min(members), len(members))
        for members in (path, star, cycle)
        for node in members
    )


def test_pivot_and_unpivot_preserve_special_names_and_null_cells(spark):
    assets = ["", "ETH", "a.`b", "block", "eth"]
    cells = [(1, asset, i) for i, asset in enumerate(assets)]
    wide_df = pivot_assets(
        make_df(spark, "block int, asset string, debt int", [*cells, (2, "eth", 9)]),
        ["block"],
        "debt",
        assets,
    )
    assert wide_df.columns == ["block", "_", "ETH", "a.`b", "block_", "eth_"]
    second_block = [(2, asset, 9 if asset == "eth" else None) for asset in assets]
    assert (
        collect_sorted_rows(unpivot_assets(wide_df, ["block"], "debt", assets))
        == cells + second_block
    )


def test_get_last_rows_returns_ascending_order(spark):
    assert [row.id for row in get_last_rows(spark.range(10), "id", 3).collect()] == [
        7,
        8,
        9,
    ]


@pytest.mark.parametrize("spread_by", [(), ["_word"]])
@pytest.mark.parametrize("max_filter_words", [1, 8, joins.MAX_FILTER_WORDS])
def test_bloom_lookup_join_matches_left_join_for_any_filter_size(
    spark, monkeypatch, max_filter_words, spread_by
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_filter_words)
    keys = [*range(-500, 500), *[7] * 500, None]
    df = make_df(spark, "_word int, key int", enumerate(keys))
    for values in ({key: -key for key in (*range(-490, 500, 7), 2**40)}, {}):
        lookup_df = make_df(
            spark, "key bigint, value bigint", [*values.items(), (None, 1)]
        )
        joined = bloom_lookup_join(df, lookup_df, ["key"], spread_by)
        assert joined.columns == ["key", "_word", "value"]
        assert collect_sorted_rows(joined, "_word", "key", "value") == [
            (i, key, values.get(key)) for i, key in enumerate(keys)
        ]


def test_bloom_lookup_join_shuffles_few_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", -1)
    monkeypatch.setattr(
        joins, "_shuffled_lookup", lambda df, *_: df.selectExpr("*", "true AS shuffled")
    )
    joined = bloom_lookup_join(
        spark.range(100_000), spark.range(0, 100_000, 50), ["id"]
    )
    assert 2_000 <= joined.filter("shuffled").count() < 4_000


def test_connected_components_cleans_up_intermediate_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "perplake.operators.components.shared_folder", lambda _: str(tmp_path)
    )
    components = connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_sorted_rows(components) == [(node, 0, 41) for node in range(41)]
    assert {file.as_uri() for file in tmp_path.rglob("*.parquet")} == set(
        components.inputFiles()
    )


def test_salted_lookup_join_matches_left_join(spark, dice):
    rows = [
        (dice.choice([random_skewed_key(dice), "a", None]), number)
        for number in range(200)
    ]
    lookup = {"a": 1, "b": 2, "unused": 3}
    joined = salted_lookup_join(
        make_df(spark, "key string, number int", rows),
        make_df(spark, "key string, value int", lookup.items()),
        ["key"],
        ["number"],
    )
    assert collect_sorted_rows(joined, "number", "key", "value") == [
        (number, key, lookup.get(key)) for key, number in rows
    ]


@pytest.mark.parametrize("max_lookup_bytes", [0, joins.MAX_LOOKUP_BYTES])
def test_outlier_blocks_do_not_skew_buckets_or_change_snapshots(
    spark, monkeypatch, max_lookup_bytes
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", max_lookup_bytes)
    rng = Random(5)
    blocks = [-(2**63), *range(1_000, 16_000, 3), 2**63 - 1]
    histories = {str(i): sorted(rng.sample(range(17_000), 300)) for i in range(3)} | {
        "late": [2**62]
    }
    versions = make_df(
        spark,
        "id string, block bigint",
        ((id, version_block) for id in histories for version_block in histories[id]),
    )
    blocks_df = make_df(spark, "block bigint", zip(blocks))
    assert collect_sorted_rows(
        snapshots_at_block_table(versions, blocks_df), "id", "snapshot_block", "block"
    ) == [
        (id, block, history[version_count - 1])
        for id, history in histories.items()
        for block in blocks
        if (version_count := bisect_right(history, block))
    ]
    assert [
        bucket for _, bucket in collect_sorted_rows(bucket_blocks(blocks_df, 71))
    ] == [*map(list, batched(blocks, 71))]


def test_first_crossing(spark):
    rng = Random(6)

    def random_timestamp() -> int:
        return (
            rng.randrange(-2, 3) * DAY
            + rng.randrange(3) * 300
            + rng.choice((-1, 0, 1, 2))
        )

    prices = [
        (rng.choice("aaab"), random_timestamp(), rng.choice((None, *range(60))))
        for _ in range(150)
    ]
    queries = [
        (
            rng.choice("abc"),
            random_timestamp(),
            rng.randrange(-2, 62),
            rng.random() < 0.5,
        )
        for _ in range(500)
    ]

    def find_first_crossing(
        key: str, after_ts: int, level: int, falling: bool
    ) -> int | None:
        later_prices = (
            (ts, price)
            for k, ts, price in prices
            if k == key and ts > after_ts and price is not None
        )
        return min(
            (
                ts
                for ts, price in later_prices
                if (price <= level if falling else price >= level)
            ),
            default=None,
        )

    queries_df = make_df(
        spark, "key string, ts bigint, level int, falling boolean", queries
    )
    result = with_first_crossing(
        queries_df,
        make_df(spark, "key string, ts bigint, price int", prices),
        "key",
        "price",
    )
    assert collect_sorted_rows(result) == [
        (*query, find_first_crossing(*query)) for query in sorted(queries)
    ]
