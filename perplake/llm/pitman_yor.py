"""Train a hierarchical Pitman-Yor bigram model (Teh, ACL 2006) with distributed Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
These restaurants share a parent, to which each of their tables sends a customer; the parent's base distribution is
uniform over the vocabulary plus one unknown word. A *dish* is one word in one restaurant, that is, a distinct bigram.

Bigrams are hash-partitioned into buckets on both words, so the restaurant of a very frequent word is spread over all
tasks. A sweep has two phases. First, the vocabulary buckets aggregate table counts by word, resample the parent, and
draw the parent's probabilities and the restaurants' auxiliary variables (`draw_pulls` in `seating`). Conditioned on
those, each bigram's table count is then resampled independently. A bigram that occurs once always has exactly one
table, so it is counted once and excluded from the sweeps.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from perplake.llm import parcels
from perplake.llm.corpus import WorkingTable
from perplake.llm.parcels import Parcel
from perplake.llm.seating import PitmanYorPrior
from perplake.llm.texts import mix64
from perplake.llm.vocabulary import (
    BLOCKS_PER_WORD_BUCKET,
    WORD_ID_BITS,
    TokenBlock,
    Vocabulary,
)


@dataclass(frozen=True)
class SamplerConfig:
    """Priors for both levels, the number of burn-in sweeps to discard, and the number of samples to average."""

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.8, concentration=1.0)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.5, concentration=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "burn_in must not be negative, and samples must be positive"
            )

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a generator seeded by `seed` and `stream_key`, so that a retried task produces the same output."""
        return np.random.default_rng([self.seed, *stream_key])


class BigramModel(NamedTuple):
    """A fitted bigram model, stored as statistics of the sampled seating arrangements.

    `words` has one parcel per vocabulary bucket: each word's count, then per sample its restaurant's table count and
    its discounted customer count in the parent. `dishes` has one parcel per bigram bucket: the bigrams and their mean
    discounted customer counts. `parents` has, per sample, the parent's uniform base mass per word and its total mass.
    """

    vocabulary: Vocabulary
    contexts: PitmanYorPrior
    words: WorkingTable
    dishes: WorkingTable
    dish_buckets: int
    parents: list[tuple[float, float]]

    def drop(self) -> None:
        for table in (self.vocabulary.table, self.words, self.dishes):
            table.drop()


def encode_bigrams(block: TokenBlock) -> np.ndarray:
    """Pack each token and its predecessor into one integer. A text's first token is preceded by an end token."""
    word_ids = block.words.astype(np.uint64)[block.tokens]
    return np.roll(word_ids, 1) << np.uint64(WORD_ID_BITS) | word_ids


def bigram_bucket(bigrams: np.ndarray, buckets: int) -> np.ndarray:
    return mix64(bigrams).astype(np.uint32) % np.uint32(buckets)


def _count_bigrams(buckets: int, parcel: Parcel) -> Iterator[Parcel]:
    block = TokenBlock(*parcel.arrays)
    bigrams, counts = np.unique(
        encode_bigrams(block)[np.repeat(block.trains, block.sizes)], return_counts=True
    )
    yield Parcel(
        bigram_bucket(bigrams, buckets), None, [bigrams, counts.astype(np.uint32)]
    )


def _merge_bigram_counts(bucket: int, tallies: Parcel) -> Iterator[Parcel]:
    yield Parcel(bucket, None, parcels.sum_by_key(*tallies.arrays))


def _index_bigram_words(
    bigrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words in `bigrams`, and the indices into them of each bigram's context and target word."""
    word_ids = np.concatenate(
        [bigrams >> np.uint64(WORD_ID_BITS), bigrams], dtype=np.uint32, casting="unsafe"
    )
    words, indices = np.unique(word_ids, return_inverse=True)
    return words, *np.split(indices.astype(np.int32), 2)


class _SeatingState(NamedTuple):
    """Sampler state for one bucket's bigrams that occur more than once. `contexts` and `dishes` index `words`."""

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    sampled_tables: np.ndarray


def _init_seating(
    sampler: SamplerConfig, word_buckets: int, counted: Parcel
) -> Iterator[Parcel]:
    """Yield a bucket's initial state (no sender), and its singleton bigrams' table counts for the vocabulary buckets."""
    bigrams, customers = counted.arrays
    is_repeated = customers > 1
    tables = np.rint(customers[is_repeated] ** sampler.contexts.discount).astype(
        np.int64
    )
    seating = _SeatingState(
        *_index_bigram_words(bigrams[is_repeated]),
        customers[is_repeated],
        tables,
        np.zeros_like(tables),
    )
    yield Parcel(counted.bucket, None, seating)
    words, contexts, targets = _index_bigram_words(bigrams[~is_repeated])
    context_tables, target_tables = (
        np.bincount(side, minlength=len(words)).astype(np.uint32)
        for side in (contexts, targets)
    )
    yield Parcel(
        words % word_buckets, counted.bucket, [words, context_tables, target_tables]
    )


def _emit_table_counts(word_buckets: int, parcel: Parcel) -> Iterator[Parcel]:
    seating = _SeatingState(*parcel.arrays)
    sides = (seating.contexts, seating.dishes)
    context_tables, target_tables = (
        np.bincount(side, seating.tables, len(seating.words)).astype(np.int64)
        for side in sides
    )
    yield Parcel(
        seating.words % word_buckets,
        parcel.bucket,
        [seating.words, context_tables, target_tables],
    )


def _add_table_counts(
    context_tables: np.ndarray,
    target_tables: np.ndarray,
    reports: Parcel | None,
    word_buckets: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's table counts as a context and as a target, after adding the counts in `reports`."""
    context_tables = context_tables.copy()
    target_tables = target_tables.copy()
    if reports:
        words, context_deltas, target_deltas = reports.arrays
        np.add.at(
            context_tables, words // word_buckets, context_deltas.astype(np.int64)
        )
        np.add.at(target_tables, words // word_buckets, target_deltas.astype(np.int64))
    return context_tables, target_tables


def _init_word_state(
    word_buckets: int, bucket: int, known: Parcel, reports: Parcel | None
) -> Iterator[Parcel]:
    _, counts = known.arrays
    zeros = np.zeros_like(counts)
    yield Parcel(
        bucket, None, [*_add_table_counts(zeros, zeros, reports, word_buckets), counts]
    )


def _resample_parent(
    sampler: SamplerConfig,
    sweep: int,
    word_buckets: int,
    odds: float,
    bucket: int,
    state: Parcel,
    reports: Parcel | None,
) -> Iterator[Parcel]:
    """Yield the bucket's new state (no sender), and reply to reports with their words' auxiliary variables and weights."""
    fixed_context_tables, fixed_target_tables, *model = state.arrays
    context_tables, customers = _add_table_counts(
        fixed_context_tables, fixed_target_tables, reports, word_buckets
    )
    rng = sampler.random(sweep, 1, bucket)
    parent = sampler.parent
    tables = parent.draw_tables(customers, np.full(len(customers), odds), rng)
    discounted = customers - parent.discount * tables
    if sweep >= sampler.burn_in:
        model += [context_tables, discounted.astype(np.float32)]
    # Independent gamma draws, normalized by their sum over all buckets, are a Dirichlet draw of the parent's probabilities.
    weights = rng.gamma(discounted + odds)
    aux_vars = sampler.contexts.draw_pulls(context_tables, rng)
    totals = [customers.sum(), tables.sum(), weights.sum()]
    if sweep == sampler.burn_in + sampler.samples - 1:
        yield Parcel(bucket, None, model, totals)
        return
    yield Parcel(
        bucket, None, [fixed_context_tables, fixed_target_tables, *model], totals
    )
    if reports:
        slots = reports.arrays[0] // word_buckets
        yield reports.reply(
            aux_vars[slots].astype(np.float32), weights[slots].astype(np.float32)
        )


def _resample_bigrams(
    sampler: SamplerConfig,
    sweep: int,
    word_buckets: int,
    total_weight: float,
    bucket: int,
    state: Parcel,
    replies: Parcel | None,
) -> Iterator[Parcel]:
    seating = _SeatingState(*state.arrays)
    if replies:
        aux_vars, weights = parcels.gather_replies(
            replies, seating.words % word_buckets
        )
        odds = (
            aux_vars[seating.contexts].astype(float)
            * weights[seating.dishes]
            / total_weight
        )
        seating = seating._replace(
            tables=sampler.contexts.draw_tables(
                seating.customers, odds, sampler.random(sweep, 2, bucket)
            ),
            sampled_tables=seating.sampled_tables
            + seating.tables * (sweep >= sampler.burn_in),
        )
    yield Parcel(bucket, None, seating)


def _average_bigram_masses(
    sampler: SamplerConfig, bucket: int, counted: Parcel, state: Parcel
) -> Iterator[Parcel]:
    (bigrams, customers), seating = counted.arrays, _SeatingState(*state.arrays)
    tables = np.ones(len(bigrams))
    tables[customers > 1] = (seating.sampled_tables + seating.tables) / sampler.samples
    yield Parcel(
        bucket,
        None,
        [bigrams, (customers - sampler.contexts.discount * tables).astype(np.float32)],
    )


def fit_bigram_model(
    corpus: WorkingTable,
    vocabulary: Vocabulary,
    sampler: SamplerConfig = SamplerConfig(),
) -> BigramModel:
    """Fit the model on all tokens of the encoded training documents. `vocabulary` must be built from the same documents."""
    word_buckets = vocabulary.buckets
    bigram_buckets = vocabulary.buckets * BLOCKS_PER_WORD_BUCKET
    partial_counts = parcels.flat_map(
        corpus.rows, partial(_count_bigrams, bigram_buckets)
    )
    bigram_counts = parcels.store(
        parcels.cogroup_by_bucket([partial_counts], _merge_bigram_counts),
        "bigram-counts",
    )
    seating = parcels.store(
        parcels.flat_map(
            bigram_counts.rows, partial(_init_seating, sampler, word_buckets)
        ),
        "seating",
    )
    inputs = [vocabulary.table.rows, seating.rows.filter("sender IS NOT NULL")]
    words = parcels.store(
        parcels.cogroup_by_bucket(inputs, partial(_init_word_state, word_buckets)),
        "parent-seating",
    )

    parent_masses = []
    parent_tables = vocabulary.words
    num_sweeps = sampler.burn_in + sampler.samples
    for sweep in range(num_sweeps):
        bigram_state = seating.rows.filter("sender IS NULL")
        odds = sampler.parent.draw_pulls(parent_tables, sampler.random(sweep, 0, 0)) / (
            vocabulary.words + 1
        )
        inputs = [
            words.rows.filter("sender IS NULL"),
            parcels.flat_map(bigram_state, partial(_emit_table_counts, word_buckets)),
        ]
        resampled = parcels.cogroup_by_bucket(
            inputs, partial(_resample_parent, sampler, sweep, word_buckets, odds)
        )
        words = parcels.store(resampled, "parent-seating", replaces=words)
        customers, parent_tables, total_weight = parcels.sum_totals(words.rows, 3)
        if sweep >= sampler.burn_in:
            uniform_mass = sampler.parent.parent_mass(parent_tables) / (
                vocabulary.words + 1
            )
            parent_masses.append(
                (uniform_mass, sampler.parent.concentration + customers)
            )
        if sweep < num_sweeps - 1:
            inputs = [bigram_state, words.rows.filter("sender IS NOT NULL")]
            resampled = parcels.cogroup_by_bucket(
                inputs,
                partial(_resample_bigrams, sampler, sweep, word_buckets, total_weight),
            )
            seating = parcels.store(resampled, "seating", replaces=seating)

    averaged = parcels.cogroup_by_bucket(
        [bigram_counts.rows, bigram_state], partial(_average_bigram_masses, sampler)
    )
    bigram_masses = parcels.store(averaged, "dishes", replaces=seating)
    bigram_counts.drop()
    return BigramModel(
        vocabulary,
        sampler.contexts,
        words,
        bigram_masses,
        bigram_buckets,
        parent_masses,
    )
