import math
from collections import Counter
from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from perplake.llm.perplexity import language_model_scores, score_corpus
from perplake.llm.pitman_yor import SamplerConfig, fit_bigram_model
from perplake.llm.seating import PitmanYorPrior, log_stirling_numbers
from perplake.llm.vocabulary import build_vocabulary, encode_corpus
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    Document,
    sort_rows,
    make_edge_case_documents,
    make_documents_df,
)

END = b""


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def extract_bigrams(text: str | None) -> list[tuple[bytes, bytes]]:
    return list(zip([END, *tokens(text)], tokens(text), strict=False))


def test_stirling_numbers_sum_seating_arrangement_weights():
    assert np.exp(log_stirling_numbers(0.25, 3)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


def test_gibbs_sampling_converges_to_exact_posterior_for_one_restaurant():
    prior = PitmanYorPrior(0.6, 1.5)
    customers = np.array([3, 4])
    base_probs = np.array([0.1, 0.7])
    num_chains = 40_000
    stirling_numbers = np.exp(log_stirling_numbers(0.6, 4))
    rng = np.random.default_rng(0)
    exact_weights = {
        state: math.prod(prior.parent_mass(table) for table in range(sum(state)))
        * (stirling_numbers[customers, state] * base_probs**state).prod()
        for state in product(range(1, 4), range(1, 5))
    }
    tables = np.ones((num_chains, 2), int)
    for _ in range(15):
        odds = np.outer(prior.draw_pulls(tables.sum(axis=1), rng), base_probs)
        tables = prior.draw_tables(
            np.tile(customers, num_chains), odds.ravel(), rng
        ).reshape(num_chains, 2)
    state_counts = Counter(map(tuple, tables.tolist()))
    for state, weight in exact_weights.items():
        assert state_counts[state] / num_chains == pytest.approx(
            weight / sum(exact_weights.values()), abs=0.01
        )


@pytest.mark.parametrize("discount", [0.5, 0.9])
@pytest.mark.parametrize("odds", [1e-9, 3.0, 400.0, 1e5])
def test_table_samples_match_exact_distribution_for_large_customer_counts(
    discount, odds
):
    logits = log_stirling_numbers(discount, 2_000)[2_000] + np.arange(2_001) * math.log(
        odds
    )
    probs = np.exp(logits - np.logaddexp.reduce(logits))
    mean = probs @ np.arange(2_001)
    std = math.sqrt(probs @ (np.arange(2_001) - mean) ** 2)
    samples = PitmanYorPrior(discount, 1).draw_tables(
        np.full(5_000, 2_000), np.full(5_000, odds), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, abs=0.25 * std + 1e-3)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=1e-3)


class SerialRestaurant:
    """Reference Chinese restaurant process sampler that tracks every table and resamples one customer at a time."""

    def __init__(
        self,
        prior: PitmanYorPrior,
        parent: "SerialRestaurant | None",
        uniform_prob: float,
        rng: Random,
    ):
        self.prior = prior
        self.parent = parent
        self.uniform = uniform_prob
        self.dice = rng
        self.tables = {}

    def weights(self, word: bytes) -> list[float]:
        base_prob = self.parent.probability(word) if self.parent else self.uniform
        new_table_weight = (
            self.prior.parent_mass(sum(map(len, self.tables.values()))) * base_prob
        )
        return [
            *(size - self.prior.discount for size in self.tables.setdefault(word, [])),
            new_table_weight,
        ]

    def probability(self, word: bytes) -> float:
        return sum(self.weights(word)) / (
            self.prior.concentration + sum(map(sum, self.tables.values()))
        )

    def seat(self, word: bytes) -> None:
        weights = self.weights(word)
        (table,) = self.dice.choices(range(len(weights)), weights)
        if table == len(self.tables[word]):
            self.tables[word].append(0)
            if self.parent:
                self.parent.seat(word)
        self.tables[word][table] += 1

    def unseat(self, word: bytes) -> None:
        sizes = self.tables[word]
        (table,) = self.dice.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if self.parent:
                self.parent.unseat(word)


def reference_scores(
    train_texts: list[str],
    test_texts: list[str],
    config: SamplerConfig,
    num_sweeps: int = 150,
) -> list[float]:
    rng = Random(0)
    vocabulary = {token for text in train_texts for token in tokens(text)}
    parent = SerialRestaurant(config.parent, None, 1 / (len(vocabulary) + 1), rng)
    bigram_probs = {
        bigram: 0.0 for text in test_texts for bigram in extract_bigrams(text)
    }
    contexts = {
        word: SerialRestaurant(config.contexts, parent, 0, rng)
        for word in {*vocabulary, *dict(list(bigram_probs))}
    }
    for sweep in range(num_sweeps):
        for context, word in (
            bigram for text in train_texts for bigram in extract_bigrams(text)
        ):
            if sweep:
                contexts[context].unseat(word)
            contexts[context].seat(word)
        for context, word in bigram_probs:
            bigram_probs[context, word] += (
                contexts[context].probability(word) / num_sweeps
            )
    return [
        sum(math.log10(bigram_probs[bigram]) for bigram in extract_bigrams(text))
        for text in test_texts
    ]


def test_distributed_sampler_matches_serial_reference(spark):
    rng = Random(6)
    phrases = [
        "the cat sat",
        "the dog ran",
        "a cat ran far",
        "The end",
        *(f"rare{i}" for i in range(12)),
    ]
    train_texts = [
        " ".join(rng.choices(phrases, [30, 9, 9, 9, *[1] * 12], k=3)) for _ in range(60)
    ]
    test_texts = [
        "the cat sat the dog ran",
        "sat cat the ran dog the",
        "rare1 unknown the novelty",
        "",
    ]
    config = SamplerConfig(
        PitmanYorPrior(0.7, 5.0), PitmanYorPrior(0.4, 2.0), burn_in=4, samples=8
    )

    documents_df = make_documents_df(spark, enumerate(train_texts))
    vocabulary = build_vocabulary(documents_df, block_bytes=800)
    model = fit_bigram_model(
        encode_corpus(documents_df, vocabulary, lit(True), block_bytes=800),
        vocabulary,
        config,
    )
    test_corpus = encode_corpus(
        make_documents_df(spark, enumerate(test_texts)), vocabulary, lit(False)
    )
    scores = collect_sorted_rows(
        score_corpus(test_corpus, model), "doc_id", "n_tokens", "score", "perplexity"
    )
    assert vocabulary.buckets > 1
    for (_, n_tokens, score, perplexity), expected in zip(
        scores, reference_scores(train_texts, test_texts, config), strict=True
    ):
        assert score / n_tokens == pytest.approx(expected / n_tokens, abs=0.15)
        assert perplexity == pytest.approx(10 ** (-score / n_tokens))
    assert 5 * scores[0][3] < scores[1][3]


def expected_counts(documents: list[Document]) -> list[tuple]:
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and crc32(b"%d" % doc_id) % 7 == 2

    counts = Counter(
        token
        for doc_id, text in documents
        if not is_held_out(doc_id)
        for token in tokens(text)
    )
    total, rows = counts.total(), []
    for doc_id, text in documents:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
            )
        )
    return [pytest.approx(row) for row in sort_rows(rows)]


def test_scores_sample_corpus_with_edge_case_rows(spark, sample_dir, tmp_path):
    documents = (
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
        + make_edge_case_documents()
    )
    make_documents_df(spark, documents).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = collect_sorted_rows(language_model_scores(spark, str(tmp_path)))
    assert [row[:6] for row in scores] == expected_counts(documents)
    assert all(-math.inf < row[6] < 0 for row in scores)
    assert sum(row[6] for row in scores if row[1]) > sum(
        row[5] for row in scores if row[1]
    )


@pytest.mark.parametrize("documents", [[], [(1, "only held out"), (2, None)]])
def test_all_probabilities_are_one_without_training_data(spark, documents):
    documents_df = make_documents_df(spark, documents)
    vocabulary = build_vocabulary(documents_df.limit(0))
    corpus = encode_corpus(documents_df, vocabulary, lit(False))
    model = fit_bigram_model(corpus, vocabulary, SamplerConfig(burn_in=1, samples=1))
    assert collect_sorted_rows(
        score_corpus(corpus, model), "n_known", "base_score", "score"
    ) == [(0, 0, 0)] * len(documents)
