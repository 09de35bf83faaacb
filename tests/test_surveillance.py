from collections import Counter
from datetime import date
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from perplake.functions.periods import DAY
from perplake.operators import joins
from perplake.plans.surveillance.farming import farming_risk_model
from perplake.plans.surveillance.offsetting import (
    linked_account_clusters,
    find_mirrored_lots,
    match_offsetting_lots,
    offsetting_trade_pairs,
)
from perplake.plans.surveillance.rewards import repeated_quest_claims
from perplake.sources.feeds import TRADES
from tests.builders import encode_row, make_event, collect_sorted_rows
from tests.test_models import compute_roc_auc


def make_trades(*trade_specs: tuple[str, int, int]) -> list[dict]:
    return [
        make_event(str(trade_id), ts, account=account, asset="ETH", size=size)
        for trade_id, (account, ts, size) in enumerate(trade_specs)
    ]


def test_offsetting_trade_pairs_are_counted_once(spark, feeds):
    trades = make_trades(
        *[("b", 100, 5)] * 3,
        ("a", 40, -5),
        ("a", 160, -5),
        ("c", 161, -5),
        ("b", 100, -5),
        ("d", 100, 0),
    )
    assert collect_sorted_rows(
        offsetting_trade_pairs(spark, feeds(trades=trades * 2))
    ) == [("a", "b", 6, 1, 40, 160)]


def test_claims_are_clustered_by_ownership_and_repeated_offsetting_trades(spark, feeds):
    repeated_offsets = [("b", 0, 1), ("c", 0, -1), ("b", 500, -2), ("c", 500, 2)]
    single_offset = [("c", 900, 3), ("d", 900, -3)]
    owners = {"b": "a", "d": "e", "self": "self", "orphan": None}
    data_dir = feeds(
        trades=make_trades(*repeated_offsets, *single_offset),
        account_owners=[
            {"id": proxy, "owner": owner} for proxy, owner in owners.items()
        ],
        chain_blocks=[{"block": 2, "ts": 2}],
        stat_versions=[
            encode_row(id=account, account=account, block=2, total_volume=100)
            for account in "acdz"
        ],
    )
    assert collect_sorted_rows(linked_account_clusters(spark, data_dir)) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 2, 1),
        ("e", "d", 2, 1),
    ]
    assert collect_sorted_rows(
        repeated_quest_claims(spark, data_dir, start_block=1)
    ) == [("a", 3, 2, 200, 0)]


def test_skewed_trade_size_is_matched_exactly_across_multiple_partitions(
    unmerged, feeds
):
    num_buyers, num_sellers = 3_100, 1_100
    burst = [
        *((f"b{i}", i % 60, 1) for i in range(num_buyers)),
        *((f"s{i}", i % 60, -1) for i in range(num_sellers)),
    ]
    matches_df = match_offsetting_lots(
        TRADES.read(unmerged, feeds(trades=make_trades(*burst)))
    )
    pair_id = expr(
        f"bigint(substr(buyer, 2)) * {num_sellers} + bigint(substr(seller, 2))"
    )
    partition_stats = (
        matches_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum(F.hash(pair_id)))
        .collect()
    )
    expected_totals = (
        unmerged.range(num_buyers * num_sellers)
        .agg(count("*"), F.sum(F.hash("id")))
        .first()
    )
    assert (
        sum(row[1] for row in partition_stats),
        sum(row[2] for row in partition_stats),
    ) == expected_totals
    assert max(row[1] for row in partition_stats) < 0.4 * num_buyers * num_sellers


def test_high_degree_owner_forms_one_cluster_with_broadcast_disabled(
    unmerged, feeds, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", -1)
    proxies = [f"proxy {number:04d}" for number in range(3_000)]
    clusters_df = linked_account_clusters(
        unmerged, feeds(account_owners=[{"id": id, "owner": "hub"} for id in proxies])
    )
    assert collect_sorted_rows(clusters_df) == [
        ("hub", "hub", 3_001, 3_000),
        *((proxy, "hub", 3_001, 1) for proxy in proxies),
    ]


def test_farming_model_uses_latest_daily_review_and_counts_mirrored_trades_once(
    spark, feeds
):
    trades = make_trades(
        ("a", 0, 1), ("a", 0, 1), ("a", 9, 7), ("b", 1, -1), ("c", 2, -1), ("a", DAY, 1)
    )
    verdicts = [
        ("a", "farming"),
        ("b", "farming"),
        ("b", "cleared"),
        ("c", "farming"),
        ("c", "undecided"),
    ]
    reviews = [
        {"review_id": id, "ts": 5, "account": account, "verdict": verdict}
        for id, (account, verdict) in enumerate(verdicts)
    ]
    scored_df = farming_risk_model(
        spark, feeds(trades=trades, account_reviews=reviews), first_day=date(1970, 1, 1)
    )
    assert collect_sorted_rows(
        scored_df, "account", "trades", "mirrored", "farming", "probability"
    ) == [
        ("a", 1, 0, None, 0.5),
        ("a", 3, 2, True, 0.5),
        ("b", 1, 1, False, 0.5),
        ("c", 1, 1, None, 0.5),
    ]


def test_farming_model_predicts_on_out_of_time_holdout(spark, large_sample_dir):
    labeled_pdf = (
        farming_risk_model(spark, large_sample_dir)
        .where("farming IS NOT NULL")
        .toPandas()
    )
    assert labeled_pdf.day.min() >= date(2023, 2, 1)
    assert compute_roc_auc(labeled_pdf, "farming") >= 0.85


def test_find_mirrored_lots_matches_brute_force_search(spark, feeds):
    rng = Random(3)
    trades = [
        (rng.choice("aaab"), rng.randrange(-3_000, 3_000, 30), rng.randint(-2, 2))
        for _ in range(600)
    ]
    rows = [
        make_event(str(trade_id), ts, account=account, asset="ETH", size=size)
        for trade_id, (account, ts, size) in enumerate(trades)
    ]
    expected = [
        (account, ts, size, lots)
        for (account, ts, size), lots in sorted(Counter(trades).items())
        if any(
            other_account != account
            and abs(other_ts - ts) <= 60
            and other_size == -size != 0
            for other_account, other_ts, other_size in trades
        )
    ]
    assert 100 < len(expected) < len(set(trades)) - 100
    mirrored_df = find_mirrored_lots(TRADES.read(spark, feeds(trades=rows)))
    assert collect_sorted_rows(mirrored_df, "account", "ts", "size", "lots") == expected


def test_find_mirrored_lots_avoids_join_explosion_on_single_timestamp(spark):
    size_expr = "CAST(id % 2 * 2 - 1 AS decimal(38,18)) AS size"
    trades_df = spark.range(200_000).selectExpr(
        "string(id) AS account", "'ETH' AS asset", "0L AS ts", size_expr
    )
    assert find_mirrored_lots(trades_df).count() == 200_000
