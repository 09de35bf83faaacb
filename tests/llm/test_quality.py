import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from perplake.llm.quality import fit_log_ratios, score_quality, quality_verdicts
from perplake.operators import joins
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NUM_BUCKETS = 64


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_hash_buckets(text: str | None) -> list[int]:
    unigram_hashes = [xxh64_intdigest(word.encode(), 42) for word in split_words(text)]
    seeds = (
        xxh64_intdigest(first.to_bytes(8, "little"), 42)
        for first, _ in pairwise(unigram_hashes)
    )
    bigram_hashes = [
        xxh64_intdigest(second.to_bytes(8, "little"), seed)
        for second, seed in zip(unigram_hashes[1:], seeds)
    ]
    return [ngram_hash % NUM_BUCKETS for ngram_hash in unigram_hashes + bigram_hashes]


@pytest.mark.parametrize("max_lookup_bytes", [-1, joins.MAX_LOOKUP_BYTES])
def test_metrics_log_ratios_and_filter_decisions_match_brute_force(
    spark, monkeypatch, max_lookup_bytes
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", max_lookup_bytes)
    rng = Random(8)
    repeated_phrase = " ".join(f"r{i}" for i in range(9))
    distinct_words = [f"w{i}" for i in range(42)]
    texts = [
        *(
            " ".join([repeated_phrase, *distinct_words[:count], repeated_phrase])
            for count in (41, 42)
        ),
        *(" ".join(distinct_words[:count]) for count in (19, 20)),
        *("a " * count for count in (8, 9)),
        "x\nx\n \n \nx \nx\r\n#*$%&|<>!",
        *(
            "".join(rng.choices(["a ", "a ", "a\n", "b\t", "|"], k=120))
            for _ in range(20)
        ),
        *(generate_text(rng, 50) for _ in range(20)),
    ]
    documents = [*enumerate(texts), *make_edge_case_documents()]
    trusted_ids = {*range(len(texts) - 10, len(texts)), 9_008}
    documents_df = make_documents_df(spark, documents)
    trusted_ids_df = make_df(
        spark, "doc_id bigint", [*zip(trusted_ids), (9_008,), (None,)]
    )
    ratios = fit_log_ratios(
        documents_df, trusted_ids_df, buckets=NUM_BUCKETS, smoothing=2
    )

    raw_counts = Counter(
        bucket for _, text in documents for bucket in reference_hash_buckets(text)
    )
    target_counts = Counter(
        bucket
        for doc_id, text in documents
        if doc_id in trusted_ids
        for bucket in reference_hash_buckets(text)
    )
    target_fraction = target_counts.total() / raw_counts.total()
    assert ratios == pytest.approx(
        [
            math.log((target_counts[i] + 2) / (raw_counts[i] * target_fraction + 2))
            for i in range(NUM_BUCKETS)
        ]
    )

    expected = []
    for doc_id, text in documents:
        ratio = sum(ratios[bucket] for bucket in reference_hash_buckets(text)) / max(
            len(reference_hash_buckets(text)), 1
        )
        expected.append(
            (
                doc_id,
                *reference_metrics(text),
                ratio,
                not reference_metrics(text)[-1] and ratio >= 0,
            )
        )
    scored_df = score_quality(documents_df, ratios, threshold=0)
    assert collect_sorted_rows(
        scored_df, "doc_id", *METRIC_COLUMNS, "log_ratio", "kept"
    ) == list(map(pytest.approx, sort_rows(expected)))
    assert scored_df.select("_words").distinct().collect() == [("extra",)]


def test_log_ratios_are_zero_for_empty_corpus_or_no_trusted_documents(spark):
    empty_ids_df = make_df(spark, "doc_id bigint", [])
    for documents in ([], [(1, generate_text(Random(1), 30))]):
        ratios = fit_log_ratios(
            make_documents_df(spark, documents), empty_ids_df, buckets=NUM_BUCKETS
        )
        assert ratios == [0] * NUM_BUCKETS
        assert collect_sorted_rows(
            score_quality(make_documents_df(spark, documents), ratios), "kept"
        ) == [(True,)] * len(documents)


def test_drops_low_quality_and_keeps_clean_held_out_documents(
    spark, sample_dir, tmp_path, capsys
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    labels[labels.doc_id % 3 > 0].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scored_df = quality_verdicts(spark, str(tmp_path))
    held_out = scored_df.toPandas().merge(labels[labels.doc_id % 3 == 0])
    retention_rates = held_out[~held_out.base_failed].groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.97
    assert retention_rates[0] <= 0.3
    scored_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
