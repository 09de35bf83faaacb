"""The test languages are synthetic; only their labels are real language codes."""

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from perplake.llm import language_id, svm
from perplake.llm.language_id import (
    document_languages,
    fit_language_model,
    identify_languages,
    extract_ngram_features,
)
from perplake.llm.svm import SparseRows, fit_svm
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    make_documents_df,
)

LABELLED_SCHEMA = "text string, lang string"
# Languages in the same family differ only in their last syllable.
SYLLABLES = {
    "es": "la mo ri ta ne ción",
    "pt-BR": "la mo ri ta ne ção",
    "it": "la mo ri ta ne zio",
    "da": "sk et hv or gen ø",
    "sv": "sk et hv or gen ö",
    "xx": "山 川 日 月 木 水",
}


def generate_language_text(language: str, rng: Random, num_words: int = 30) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


def make_labelled_examples(
    seed: int, examples_per_language: int
) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [
        (generate_language_text(language, rng), language)
        for language in SYLLABLES
        for _ in range(examples_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "es"), ("12 34", "fi"), ("lamo rita", None)]
    mislabelled_duplicates = [(generate_language_text("it", Random(9)), "es")] * 500
    rows = make_labelled_examples(1, 150) + invalid_rows + mislabelled_duplicates
    return fit_language_model(make_df(spark, LABELLED_SCHEMA, rows), max_examples=60)


def test_features_are_square_roots_of_character_ngram_frequencies():
    texts = ["Ab, ab!", None, "", "1 ?", "É", "漢字\U0001f600abc\0Abd"]
    offsets, _, values = extract_ngram_features(pa.array(texts))
    for text, features in zip(texts, np.split(values, offsets[1:-1]), strict=True):
        words = "".join(
            char if char.isalpha() else " " for char in (text or "").lower()
        ).split()
        padded = f" {' '.join(words)} " if words else ""
        ngrams = Counter(
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        )
        assert sorted(features**2) == pytest.approx(
            sorted(count / ngrams.total() for count in ngrams.values())
        )


def test_svm_minimizes_primal_objective(monkeypatch):
    monkeypatch.setattr(svm, "TOLERANCE", 1e-9)
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(60, 5)) / 3
    labels = np.where(dense[:, 0] + rng.normal(size=60) / 6 > 0.2, 1, -1)
    rows = SparseRows(np.arange(0, 301, 5), np.tile(np.arange(5), 60), dense.ravel())
    weights = fit_svm(rows, labels, 5, cost=2.0)
    costs = 2.0 * 30 / np.array([(labels == label).sum() for label in labels])
    hinge_losses = np.maximum(1 - labels * (dense @ weights), 0)
    assert weights == pytest.approx(
        2 * (costs * labels * hinge_losses) @ dense, abs=1e-6
    )
    assert rows.margins(weights[None]) == pytest.approx(dense @ weights[:, None])


def test_pairwise_classifiers_distinguish_related_languages(spark, model):
    assert model.families == [("da", "sv"), ("es", "it", "pt-BR"), ("xx",)]
    assert len(model.weights) == 3 + 1 + 3
    test_df = make_df(spark, LABELLED_SCHEMA, make_labelled_examples(2, 50))
    predictions = identify_languages(test_df, model).toPandas()
    assert (
        predictions.lang == predictions.lang_pred
    ).all() and predictions.score.between(0.4, 1).all()

    inverted_model = model._replace(
        weights=np.vstack([model.weights[:3], -model.weights[3:]])
    )
    related_df = test_df.where("lang != 'xx'")
    for language, predicted in collect_sorted_rows(
        identify_languages(related_df, inverted_model), "lang", "lang_pred"
    ):
        assert predicted != language and any(
            {language, predicted} <= set(family) for family in model.families
        )


def test_handles_edge_cases_and_mixed_language_text_longer_than_a_batch(spark, model):
    rng = Random(3)
    mixed_document = (
        1,
        generate_language_text("da", rng, 5_000)
        + generate_language_text("it", rng, 400_000),
    )
    documents_df = make_documents_df(
        spark, [*make_edge_case_documents(), mixed_document, (2, "42 \U0001f600 ×")]
    )
    predictions_df = identify_languages(documents_df, model)
    assert (
        set(predictions_df.columns)
        == {*documents_df.columns, "lang_pred"}
        >= set(CONFLICTING_COLUMN_NAMES)
    )
    rows = collect_sorted_rows(predictions_df, "doc_id", "text", "lang_pred", "score")
    assert len(rows) == len(make_edge_case_documents()) + 2
    for doc_id, text, language, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES and 0 <= score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )
        assert doc_id != 1 or language == "it"


def test_model_is_independent_of_partitioning(spark):
    training_df = make_df(spark, LABELLED_SCHEMA, make_labelled_examples(4, 40))
    first, second = (
        fit_language_model(training_df.repartition(count), max_examples=10).weights
        for count in (1, 5)
    )
    assert np.array_equal(first, second)


def test_handles_zero_one_and_too_many_languages(spark, monkeypatch):
    texts_df = make_df(spark, LABELLED_SCHEMA, [("lamo", None), ("", None)])
    assert (
        collect_sorted_rows(
            identify_languages(texts_df, empty_model := fit_language_model(texts_df)),
            "lang_pred",
        )
        == [("und",)] * 2
    )
    assert identify_languages(texts_df.limit(0), empty_model).isEmpty()
    single_language_model = fit_language_model(texts_df.withColumn("lang", lit("es")))
    assert collect_sorted_rows(
        identify_languages(texts_df, single_language_model), "lang_pred"
    ) == [("es",), ("und",)]
    monkeypatch.setattr(language_id, "MAX_MACHINES", 6)
    with pytest.raises(ValueError, match="over 6 machines"):
        fit_language_model(
            make_df(spark, LABELLED_SCHEMA, make_labelled_examples(5, 1))
        )


def test_held_out_accuracy_on_sample_corpus(spark, large_sample_dir):
    predictions = document_languages(spark, large_sample_dir).toPandas()
    assert list(predictions.held_out) == [
        crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{large_sample_dir}/documents.parquet")
    )
    assert (held_out.lang == held_out.lang_pred).groupby(
        held_out.lang
    ).mean().min() >= 0.98
