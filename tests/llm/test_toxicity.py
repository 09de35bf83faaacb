import re
from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from perplake.llm import toxicity
from perplake.llm.corpus import read_table
from perplake.llm.positive_unlabelled import Examples, non_negative_risk
from perplake.llm.toxicity import (
    SelectedFeatures,
    ToxicityModel,
    confirmed_toxic,
    fit_on_labels,
    fit_toxicity,
    remove_toxic,
    toxicity_scores,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
)

# Made-up words that stand in for real insults.
INSULTS = ("Grobnik", "wretchel!", "(flarbo)")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def corpus() -> list[tuple[int, str]]:
    """Build a synthetic corpus in which every fifth document is toxic."""
    rng = Random(1)
    insults = (
        " ".join(rng.choices(INSULTS, k=2)) if doc_id % 5 == 0 else ""
        for doc_id in range(600)
    )
    return [
        (doc_id, f"{generate_text(rng, 20)} {insult} {generate_text(rng, 20)}")
        for doc_id, insult in enumerate(insults)
    ]


def test_gradient_matches_finite_differences_and_reverses_when_risk_is_negative():
    positive = Examples(*map(np.array, ([0, 1, 2, 2], [0, 1, 0, 1], [0, 1, 1], [1, 5])))
    unlabelled = Examples(*map(np.array, ([0], [0], [0], [2, 1, 1, 1])))
    weights = np.array([0.3, 0.2, -0.1])
    risk, gradient = non_negative_risk(positive, unlabelled, 0.25, weights)
    perturbed_risks = [
        non_negative_risk(positive, unlabelled, 0.25, weights + 1e-7 * direction)[0]
        for direction in np.eye(3)
    ]
    assert (np.array(perturbed_risks) - risk) / 1e-7 == pytest.approx(
        gradient, abs=1e-6
    )

    # Feature 1 occurs only in a positive example, so a large weight would push the negative-class risk below zero.
    risk, gradient = non_negative_risk(
        positive, unlabelled, 0.25, np.array([0.0, 9.0, -6.0])
    )
    assert risk >= 0
    assert gradient[1] > 0


def test_features_scores_and_risk_match_dense_computation(spark):
    rng = Random(4)
    feature_words = ("grobnik", "wretchel", "flarbo")
    vocabulary = (*INSULTS, "grob", "growl", "flare", *["plain"] * 30)
    texts = [
        " ".join(rng.choices(vocabulary, k=num_words))
        for num_words in (0, 1, 32, 33, 64, 65, 96, 97, 500)
    ]
    hashes, _ = toxicity._hash_features(pa.array(feature_words))
    weights = np.random.default_rng(4).normal(size=len(hashes))
    bias = -1.0

    def compute_dense_score(text: str) -> float:
        words = re.findall(r"\w+", text.lower())
        windows = [
            words[start : start + 64] for start in range(0, max(len(words) - 32, 1), 32)
        ]
        features = [
            (term, prefix_length)
            for term in feature_words
            for prefix_length in (None, 3, 4, 5)
        ]
        counts = [
            [
                sum(word[:prefix_length] == term[:prefix_length] for word in window)
                for term, prefix_length in features
            ]
            for window in windows
        ]
        odds = np.exp(np.array(counts) @ weights + bias).mean()
        return odds / (1 + odds)

    expected = np.array([compute_dense_score(text) for text in texts])
    model = ToxicityModel(
        SelectedFeatures(np.sort(hashes)), np.append(weights[hashes.argsort()], bias)
    )
    scores = collect_sorted_rows(
        make_documents_df(spark, enumerate(texts)).select("doc_id", model.score())
    )
    assert [score for _, score in scores] == pytest.approx(expected)
    positive, unlabelled = (
        toxicity._build_window_examples(model.markers.marks(pa.array(subset)))
        for subset in (texts[6:], texts)
    )
    expected_risk = 0.3 * (1 - expected[6:].mean()) + max(
        expected.mean() - 0.3 * expected[6:].mean(), 0
    )
    assert non_negative_risk(positive, unlabelled, 0.3, model.weights)[
        0
    ] == pytest.approx(expected_risk)


def test_selects_all_significant_features(spark):
    rng = Random(5)
    insults = [f"{i:04d}x" for i in range(2_000)]
    toxic_documents = [(-i, " ".join(rng.sample(insults, 1_000))) for i in range(1, 61)]
    reported_df = make_df(spark, "doc_id bigint", zip(range(-60, 0)))
    assert (
        len(
            fit_toxicity(
                make_documents_df(spark, [*corpus(), *toxic_documents]),
                reported_df,
                prior=1 / 11,
            ).markers.keys
        )
        > 3 * 2_000
    )


def test_detects_unreported_toxic_documents_from_bounded_training_sample(spark):
    long_toxic_document = (
        9_100,
        f"{generate_text(Random(2), 400_000)} grobnik, FLARBO",
    )
    documents_df = make_documents_df(
        spark, [*corpus(), *make_edge_case_documents(), long_toxic_document]
    )
    reported_df = make_df(
        spark, "doc_id bigint", [*zip(range(0, 600, 10)), (0,), (None,), (123_456,)]
    )
    model = fit_toxicity(
        documents_df, reported_df, prior=0.2, max_toxic=50, max_unlabelled=400
    )
    filtered_df = remove_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        [*(row for row in corpus() if row[0] % 5), *make_edge_case_documents()]
    )


def test_duplicate_toxic_documents_do_not_dominate_feature_selection(spark):
    duplicated_text = f"{generate_text(Random(3), 500)} grobnik"
    documents_df = make_documents_df(
        spark,
        [*corpus(), *((doc_id, duplicated_text) for doc_id in range(1_000, 1_300))],
    )
    reported_df = make_df(
        spark, "doc_id bigint", zip([*range(0, 600, 5), *range(1_000, 1_300)])
    )
    filtered_df = remove_toxic(
        documents_df, fit_toxicity(documents_df, reported_df, prior=420 / 900)
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(600) if doc_id % 5
    ]


def test_weights_are_independent_of_held_out_labels_and_partitioning(spark):
    def fit_weights(flip_held_out: bool, num_partitions: int) -> list[float]:
        flipped_ids = {
            doc_id
            for doc_id in range(600)
            if flip_held_out and crc32(b"%d" % doc_id) % 5 == 0
        }
        labels = [
            (doc_id, int((doc_id % 5 == 0) != (doc_id in flipped_ids)))
            for doc_id in range(0, 600, 2)
        ]
        dirty_labels_df = make_df(
            spark, LABEL_SCHEMA, [*labels, *labels[:9], (1, None), (None, 1)]
        )
        return fit_on_labels(
            make_documents_df(spark, corpus(), num_partitions), dirty_labels_df
        ).weights.tolist()

    assert fit_weights(False, 1) == fit_weights(True, 4)


def test_removes_confirmed_toxic_documents_regardless_of_score_unless_held_out(spark):
    documents = [
        *make_edge_case_documents(20),
        *((doc_id, "harmless") for doc_id in range(20)),
    ]
    documents_df = make_documents_df(spark, documents)
    edge_case_labels = [(None, 1), (9_004, 0), (9_005, None), (9_008, 1), (9_008, 1)]
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [*edge_case_labels, *((doc_id, 1) for doc_id in range(20))],
    )
    filtered_df = remove_toxic(
        documents_df,
        fit_on_labels(documents_df, labels_df.limit(0)),
        confirmed_toxic(labels_df),
    )
    removed_ids = {
        doc_id for doc_id in (*range(20), 9_008) if crc32(b"%d" % doc_id) % 5
    }
    assert 0 < len(removed_ids) < 21
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        row for row in documents if row[0] not in removed_ids
    )


def test_scores_are_zero_without_toxic_examples(spark):
    for documents in (make_edge_case_documents(), []):
        documents_df = make_documents_df(spark, documents)
        model = fit_on_labels(documents_df, make_df(spark, LABEL_SCHEMA, [(9_004, 0)]))
        assert collect_sorted_rows(documents_df.select(model.score())) == [(0,)] * len(
            documents
        )


def test_held_out_accuracy_on_sample_corpus(spark, large_sample_dir):
    scores = toxicity_scores(spark, large_sample_dir).toPandas()
    assert list(scores.held_out) == [
        crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_sample_dir}/labels.parquet")
    )
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.9
    assert positive_rate_by_label[0] <= 0.01


def test_classification_is_robust_to_document_length(spark, large_sample_dir):
    documents_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_on_labels(documents_df, labels_df)
    rng = Random(6)
    clean_df = remove_toxic(
        documents_df.join(labels_df.where("toxic = 0"), "doc_id"), model
    )
    clean_texts = [text for (text,) in collect_sorted_rows(clean_df, "text")]
    long_texts = ["\n".join(rng.sample(clean_texts, 55)) for _ in range(50)]
    assert np.mean([len(text.split()) for text in long_texts]) > 20_000
    assert (
        remove_toxic(make_documents_df(spark, enumerate(long_texts)), model).count()
        >= 49
    )
    toxic_texts = (text.replace("\n", " stupid idiot\n", 1) for text in long_texts)
    assert remove_toxic(
        make_documents_df(spark, enumerate(toxic_texts)), model
    ).isEmpty()
