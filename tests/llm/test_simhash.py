from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from perplake.llm.pigeonhole import (
    BitPartitioning,
    allocate_thresholds,
    count_bit_pairs,
    group_correlated_bits,
    find_hamming_pairs,
    candidate_layouts,
)
from perplake.llm.simhash import (
    fingerprints,
    keep_first_per_cluster,
    cluster_near_duplicates,
    simhash_classes,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    Document,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
    word,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_implementation():
    texts = [
        *(text for _, text in make_edge_case_documents()),
        "A b",
        "a\tB c",
        "tied at four words",
        "a b c a b c a b c d",
    ]
    assert fingerprints(pa.array(texts)).view(np.uint64).tolist() == list(
        map(plain_fingerprint, texts)
    )
    assert fingerprints(pa.array([None, " "], pa.string())).tolist() == [0, 0]


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((50, 3, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    expected = [
        min(
            valid_allocations,
            key=lambda allocation: row_costs[range(3), allocation].sum(),
        )
        for row_costs in costs
    ]
    assert (allocate_thresholds(costs) + 1 == expected).all()


def test_correlated_bits_share_a_partition():
    low_bits = np.random.default_rng(1).integers(2**32, size=4_000)
    groups = group_correlated_bits(
        count_bit_pairs(low_bits << 32 | low_bits), len(low_bits), 4
    )
    assert sorted(bit for group in groups for bit in group) == list(range(64))
    assert all({bit ^ 32 for bit in group} == set(group) for group in groups)


def test_fingerprint_skips_partition_where_its_value_is_a_hot_key():
    simhashes = np.random.default_rng(2).integers(2**63, size=20_000)
    simhashes[:10_000] &= -(2**21)
    layout = BitPartitioning([range(21), range(21, 42), range(42, 64)], distance=2)
    thresholds = allocate_thresholds(
        layout.costs(simhashes[[0, -1]], layout.histograms(simhashes))
    )
    assert thresholds.tolist() == [[-1, 1, 0], [0, 0, 0]]


def test_mean_cost_matches_optimal_shared_thresholds():
    simhashes = np.random.default_rng(3).integers(2**63, size=20_000) & -(2**15)
    layout = BitPartitioning([range(21), range(21, 42), range(42, 64)], distance=2)
    costs = layout.costs(simhashes, layout.histograms(simhashes)).mean(axis=0)
    min_cost = min(
        costs[range(3), allocation].sum()
        for allocation in product(range(4), repeat=3)
        if sum(allocation) == 3
    )
    assert layout.mean_cost(layout.histograms(simhashes)) == pytest.approx(
        min_cost, rel=0.01
    )


@pytest.mark.parametrize(("rows", "partitions"), [(10**5, 3), (10**8, 3), (10**10, 2)])
def test_partitions_widen_only_when_false_positives_cost_more_than_probes(
    rows, partitions
):
    simhashes = np.random.default_rng(4).integers(-(2**63), 2**63, size=10**5)
    scale = rows // len(simhashes)
    layouts = candidate_layouts(count_bit_pairs(simhashes) * scale, rows, distance=2)
    assert (
        len(
            min(
                layouts,
                key=lambda layout: layout.mean_cost(
                    layout.histograms(simhashes) * scale
                ),
            ).groups
        )
        == partitions
    )


def test_two_partitions_with_unequal_thresholds_find_all_pairs(spark, monkeypatch):
    rng = Random(5)
    centres = [rng.getrandbits(63) for _ in range(100)]
    simhashes = sorted(
        {
            centre ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(3)
            for centre in centres * 8
        }
    )
    nodes_df = make_df(spark, "node int, fingerprint bigint", enumerate(simhashes))
    monkeypatch.setattr(
        BitPartitioning, "mean_cost", lambda layout, histograms: len(layout.groups)
    )
    pairs = combinations(range(len(simhashes)), 2)
    assert collect_sorted_rows(find_hamming_pairs(nodes_df, 2)) == [
        (a, b) for a, b in pairs if (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ]


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 1_024), (2, 150), (5, 1_024)])
def test_hamming_pairs_match_brute_force_including_split_buckets(
    spark, distance, max_bucket
):
    rng = Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)]
    sampled_centres = (
        rng.choice([centres[0], rng.choice(centres)]) for _ in range(2_500)
    )
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for centre in sampled_centres
    }
    simhashes = np.sort(np.array(list(values), np.uint64).view(np.int64))
    nodes_df = make_df(
        spark, "node int, fingerprint bigint", enumerate(simhashes.tolist())
    )
    within_distance = (
        np.bitwise_count((simhashes[:, None] ^ simhashes).view(np.uint64)) <= distance
    )
    expected = list(map(tuple, np.argwhere(np.triu(within_distance, 1)).tolist()))
    assert (
        collect_sorted_rows(
            find_hamming_pairs(nodes_df, distance, max_bucket=max_bucket)
        )
        == expected
    )


def make_near_duplicate_chains() -> list[Document]:
    """Build documents that each differ from the previous one by one word, so clusters form transitively."""
    rng = Random(12)
    words = generate_text(rng, 900).split()
    documents = []
    for doc_id in rng.sample(range(500), 60):
        words[rng.randrange(len(words))] = word(rng)
        documents.append((doc_id, " ".join(words)))
    return documents


def reference_duplicate_classes(documents: list[Document]) -> list[list[int]]:
    simhashes, clusters = [plain_fingerprint(text) for _, text in documents], []
    for index, simhash in enumerate(simhashes):
        matching_clusters = [
            cluster
            for cluster in clusters
            if any((simhash ^ simhashes[member]).bit_count() <= 2 for member in cluster)
        ]
        clusters = [
            *(cluster for cluster in clusters if cluster not in matching_clusters),
            sum(matching_clusters, [index]),
        ]
    return clusters


def get_min_doc_id(documents: list[Document], indices: list[int]) -> int | None:
    return min({documents[index][0] for index in indices} - {None}, default=None)


def test_clusters_match_brute_force(spark, tmp_path):
    documents = [
        *make_near_duplicate_chains(),
        *make_edge_case_documents(long_words=2_000),
    ]
    make_documents_df(spark, documents).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    clusters = reference_duplicate_classes(documents)
    assert (
        max(
            len({plain_fingerprint(documents[index][1]) for index in cluster})
            for cluster in clusters
        )
        > 3
    )
    assert collect_sorted_rows(simhash_classes(spark, str(tmp_path))) == sort_rows(
        (
            documents[index][0],
            f"{plain_fingerprint(documents[index][1]):016x}",
            get_min_doc_id(documents, cluster),
        )
        for cluster in clusters
        for index in cluster
    )


@pytest.mark.parametrize("documents", [make_edge_case_documents(long_words=2_000), []])
def test_keeps_exactly_one_row_per_cluster(spark, documents):
    documents_df = make_documents_df(spark, documents)
    deduplicated_df = keep_first_per_cluster(
        documents_df, cluster_near_duplicates(documents_df)
    )
    assert deduplicated_df.columns == documents_df.columns
    expected_ids = [
        get_min_doc_id(documents, cluster)
        for cluster in reference_duplicate_classes(documents)
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        zip(expected_ids)
    )
