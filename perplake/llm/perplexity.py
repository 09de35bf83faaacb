"""Scores each document with a language model trained on the corpus. Atypical text has high perplexity.

The model is too large to broadcast. Instead, each block of documents sends lookup requests for its distinct words and
bigrams to the model's buckets, then computes its token probabilities from the replies.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from perplake.llm import parcels
from perplake.llm.corpus import WorkingTable, in_fold, read_table
from perplake.llm.parcels import Parcel
from perplake.llm.pitman_yor import (
    BigramModel,
    encode_bigrams,
    bigram_bucket,
    fit_bigram_model,
)
from perplake.llm.texts import sizes_to_offsets, flag_run_starts
from perplake.llm.vocabulary import TokenBlock, build_vocabulary, encode_corpus

HELD_OUT_FOLD, FOLDS = 2, 7
SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double, perplexity double"


def _request_word_stats(buckets: int, parcel: Parcel) -> Iterator[Parcel]:
    words = np.sort(TokenBlock(*parcel.arrays).words)
    yield Parcel(words % buckets, parcel.bucket, [words // buckets])


def _lookup_word_stats(
    samples: int, _: int, known: Parcel | None, questions: Parcel | None
) -> Iterator[Parcel]:
    if questions:
        oov_stats = [
            np.zeros(1, np.int64),
            *[np.zeros(1, np.int64), np.zeros(1, np.float32)] * samples,
        ]
        yield questions.reply(
            *(
                column[questions.arrays[0]]
                for column in (known.arrays if known else oov_stats)
            )
        )


def _request_bigram_masses(buckets: int, parcel: Parcel) -> Iterator[Parcel]:
    bigrams = np.sort(encode_bigrams(TokenBlock(*parcel.arrays)))
    bigrams = bigrams[flag_run_starts(bigrams)]
    yield Parcel(bigram_bucket(bigrams, buckets), parcel.bucket, [bigrams])


def _lookup_bigram_masses(
    _: int, known: Parcel | None, questions: Parcel | None
) -> Iterator[Parcel]:
    if questions:
        (requested,) = questions.arrays
        bigrams, masses = (
            known.arrays if known else (np.zeros(1, np.uint64), np.zeros(1, np.float32))
        )
        indices = np.minimum(np.searchsorted(bigrams, requested), len(bigrams) - 1)
        yield questions.reply(masses[indices] * (bigrams[indices] == requested))


class _BlockScorer:
    """Scores a block's documents from its lookup replies and the model's small set of global parameters."""

    def __init__(self, model: BigramModel):
        self._contexts = model.contexts
        self._parents = model.parents
        self._word_buckets = model.vocabulary.buckets
        self._dish_buckets = model.dish_buckets
        self._add_one_total = model.vocabulary.tokens + model.vocabulary.words + 1

    def __call__(
        self, _: int, encoded: Parcel, word_replies: Parcel, bigram_replies: Parcel
    ) -> pa.Table:
        block = TokenBlock(*encoded.arrays)
        bigrams, inverse = np.unique(encode_bigrams(block), return_inverse=True)
        masses = parcels.gather_replies(
            bigram_replies, bigram_bucket(bigrams, self._dish_buckets)
        )[0][inverse].astype(float)
        del bigrams, inverse

        words = np.sort(block.words)
        counts, *samples = parcels.gather_replies(
            word_replies, words % self._word_buckets
        )
        tokens = np.searchsorted(words, block.words)[block.tokens]
        contexts = np.roll(tokens, 1)
        for table_counts, discounted, (uniform, total) in zip(
            samples[::2], samples[1::2], self._parents, strict=True
        ):
            parent_probs = (
                (discounted.astype(float) + uniform) / total / len(self._parents)
            )
            masses += (
                self._contexts.parent_mass(table_counts)[contexts]
                * parent_probs[tokens]
            )
        masses /= (self._contexts.concentration + counts)[contexts]

        sum_per_document = partial(
            np.add.reduceat, indices=sizes_to_offsets(block.sizes)[:-1]
        )
        scores = sum_per_document(np.log10(masses))
        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids, mask=block.lacks_id),
                "trained": block.trains,
                "n_tokens": block.sizes,
                "n_known": sum_per_document((counts > 0)[tokens]),
                "base_score": sum_per_document(
                    np.log10((counts + 1) / self._add_one_total)[tokens]
                ),
                "score": scores,
                "perplexity": 10 ** (-scores / block.sizes),
            }
        )


def score_corpus(corpus: WorkingTable, model: BigramModel) -> DataFrame:
    """Score each row of a corpus encoded with the model's vocabulary.

    `score` is the log10 probability of the text, with each token's predictive probability averaged over the sampled
    seating arrangements, and `perplexity` is derived from it. `base_score` is the log10 probability under a baseline
    unigram model with add-one smoothing. `n_tokens` includes the end token, which is the only token of a null or empty
    text, and `n_known` counts the tokens seen in training.

    Rows with null or duplicate ids are scored like any other, and duplicate rows are each counted in training. With no
    training text, every probability is 1. Other document columns are dropped.
    """
    requests = parcels.flat_map(
        corpus.rows, partial(_request_bigram_masses, model.dish_buckets)
    )
    bigram_replies = parcels.store(
        parcels.cogroup_by_bucket([model.dishes.rows, requests], _lookup_bigram_masses),
        "dish-replies",
    )
    requests = parcels.flat_map(
        corpus.rows, partial(_request_word_stats, model.vocabulary.buckets)
    )
    replies = parcels.cogroup_by_bucket(
        [model.words.rows, requests], partial(_lookup_word_stats, len(model.parents))
    )
    word_replies = parcels.store(replies, "word-replies")
    return parcels.cogroup_by_bucket(
        [corpus.rows, word_replies.rows, bigram_replies.rows],
        _BlockScorer(model),
        SCORES_SCHEMA,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on the corpus with one of seven folds held out."""
    documents = read_table(spark, data_dir, "documents")
    is_train = ~in_fold(HELD_OUT_FOLD, FOLDS)
    vocabulary = build_vocabulary(documents.filter(is_train))
    corpus = encode_corpus(documents, vocabulary, is_train)
    model = fit_bigram_model(corpus, vocabulary)
    scores = score_corpus(corpus, model)
    model.drop()
    return scores.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        f"{vocabulary.tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
