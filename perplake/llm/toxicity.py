"""Toxicity scoring trained on positive labels only, since moderation confirms toxic documents but never clean ones.

Features are hashed words and word stems. Each text is scored over overlapping word windows, so weak signals do not
accumulate across a long clean text and a short toxic passage is not diluted. Spark samples the training data and
selects the features associated with toxic examples; numpy classifiers are fitted on all selected features with
non-negative positive-unlabelled (PU) learning; and documents are then scored per partition, without a shuffle.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from perplake.llm.corpus import (
    WorkingTable,
    join_lookup,
    in_fold,
    read_table,
    text_or_empty,
    text_udf,
)
from perplake.llm.positive_unlabelled import Examples, fit_ensemble, sigmoid
from perplake.llm.texts import (
    HashIndex,
    sizes_to_offsets,
    build_list_array,
    mix64,
    offsets_to_segment_ids,
    plain_words,
)
from perplake.operators.joins import unique_column_name

logger = logging.getLogger(__name__)

STEM_BYTES = (3, 4, 5)
FEATURES_PER_WORD = 1 + len(STEM_BYTES)
# Each window spans two consecutive strides.
WINDOW_STRIDE_WORDS = 32
TOXICITY_THRESHOLD = 0.5
HELD_OUT_FOLD, FOLDS = 0, 5
# A selected feature needs at least this lift among toxic examples, and a G statistic significant at the 0.1% level.
MIN_LIFT = 2.0
MIN_SIGNIFICANCE_SCORE = 10.83
# Cap each feature's count per text so that a single text cannot make a feature significant.
MAX_TERM_FREQUENCY = 2
REGULARIZATION = 0.005


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of every word and its stems, and each text's offsets into that array."""
    words = plain_words(texts)
    columns = [
        words.hashes(),
        *(words.hashes(size) + np.uint64(size) for size in STEM_BYTES),
    ]
    return (
        np.column_stack(columns).ravel().view(np.int64),
        FEATURES_PER_WORD * words.bounds,
    )


def _extract_capped_features(texts: pa.Array) -> pa.Array:
    """Return each text's features, keeping at most `MAX_TERM_FREQUENCY` occurrences of each."""
    features, offsets = _hash_features(texts)
    keys = mix64(offsets_to_segment_ids(offsets).view(np.uint64)) + features.view(
        np.uint64
    )
    order = np.argsort(keys, kind="stable")
    keep_mask = np.ones(len(keys), bool)
    keep_mask[order[MAX_TERM_FREQUENCY:]] = (
        keys[order[MAX_TERM_FREQUENCY:]] != keys[order[:-MAX_TERM_FREQUENCY]]
    )
    return build_list_array(sizes_to_offsets(keep_mask)[offsets], features[keep_mask])


class SelectedFeatures(HashIndex):
    """Hash index of the features used by the classifiers."""

    def marks(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's matched feature ids (`markers`), their stride indices (`steps`) and `windows` count."""
        features, offsets = _hash_features(texts)
        positions, feature_ids = self.find(features)
        match_offsets = np.searchsorted(positions, offsets)
        stride = WINDOW_STRIDE_WORDS * FEATURES_PER_WORD
        stride_ids = (
            positions - offsets[offsets_to_segment_ids(match_offsets)]
        ) // stride
        window_counts = np.maximum((np.diff(offsets) - 1) // stride, 1)
        columns = [
            build_list_array(match_offsets, feature_ids),
            build_list_array(match_offsets, stride_ids),
            window_counts,
        ]
        return pa.StructArray.from_arrays(columns, ["markers", "steps", "windows"])


def _build_window_examples(matches: pa.StructArray) -> Examples:
    """Assign each feature match to the windows that start and end with its stride, where those windows exist."""
    feature_ids, stride_ids, window_counts = matches.flatten()
    text_ids, feature_ids = (
        np.tile(column, 2)
        for column in (feature_ids.value_parent_indices(), feature_ids.flatten())
    )
    stride_ids = np.add.outer([0, -1], stride_ids.flatten().to_numpy()).ravel()
    window_counts = window_counts.to_numpy()
    in_range = (stride_ids >= 0) & (stride_ids < window_counts[text_ids])
    offsets = sizes_to_offsets(window_counts)
    matched_windows, window_ids = np.unique(
        (offsets[text_ids] + stride_ids)[in_range], return_inverse=True
    )
    return Examples(
        window_ids,
        feature_ids[in_range],
        np.searchsorted(offsets, matched_windows, "right") - 1,
        window_counts,
    )


class ToxicityModel(NamedTuple):
    markers: SelectedFeatures
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1 based only on the full text. Null and empty texts score as if no feature matched."""
        return text_udf(
            lambda texts: sigmoid(
                _build_window_examples(self.markers.marks(texts)).margins(self.weights)
            ),
            "double",
        )(text)


def _sample_ids(ids: DataFrame, limit: int, toxic: bool) -> DataFrame:
    """Sample at most `limit` ids by hash. A pre-filter sends only about twice that many to the final limit task."""
    ids = ids.select("doc_id").dropna()
    sample_key = pmod(xxhash64("doc_id", lit(toxic)), ids.count() + 1)
    sampled_ids = (
        ids.filter(sample_key < 2 * limit)
        .distinct()
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
    return sampled_ids.withColumn("toxic", lit(toxic))


def _select_features(sample: DataFrame, toxic_fraction: float) -> SelectedFeatures:
    """Select the features significantly more frequent in toxic texts (G-test). Duplicate texts count once."""
    features = explode_outer(text_udf(_extract_capped_features, "array<long>")("text"))
    by_feature = (
        sample.select("toxic", "text")
        .distinct()
        .select("toxic", features.alias("feature"))
        .groupBy("feature")
    )
    counts = by_feature.agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("other")
    )
    class_fractions = {"toxic": toxic_fraction, "other": 1 - toxic_fraction}
    terms = (
        f"if({label} = 0, 0, {label} * ln({label} / (toxic + other) / {fraction}D))"
        for label, fraction in class_fractions.items()
    )
    scored = counts.withColumn("evidence", expr(f"2 * ({' + '.join(terms)})"))
    has_min_lift = col("toxic") / toxic_fraction >= MIN_LIFT * col("other") / (
        1 - toxic_fraction
    )
    significant = scored.filter(
        has_min_lift & (col("evidence") >= MIN_SIGNIFICANCE_SCORE)
    ).select("feature")
    return SelectedFeatures(
        np.sort(significant.toArrow()["feature"].drop_null().to_numpy())
    )


def _build_training_examples(
    sample: DataFrame, features: SelectedFeatures
) -> Iterator[Examples]:
    match_udf = text_udf(
        features.marks,
        "struct<markers: array<long>, steps: array<long>, windows: long>",
    )
    table = sample.select("toxic", "doc_id", match_udf("text").alias("marks")).toArrow()
    for toxic in (True, False):
        yield _build_window_examples(
            table.filter(pc.field("toxic") == toxic)
            .sort_by("doc_id")["marks"]
            .combine_chunks()
        )


def fit_toxicity(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    *,
    max_toxic: int = 10_000,
    max_unlabelled: int = 30_000,
) -> ToxicityModel:
    """Fit a model with the documents in `toxic_ids` as positives, where `prior` is the toxic fraction of the corpus.

    Documents are sampled by a hash of `doc_id`: at most `max_toxic` positives, and `max_unlabelled` from the whole
    corpus, toxic or not. Only feature matches and their positions are collected to the driver. Null ids are never
    sampled, and duplicate ids are deduplicated by keeping the minimum text. With no toxic examples, every score is 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    known_toxic = toxic_ids.select("doc_id").join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    sampled_ids = _sample_ids(known_toxic, max_toxic, True).union(
        _sample_ids(documents, max_unlabelled, False)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    sample = WorkingTable(
        texts.groupBy("toxic", "doc_id").agg(F.min(text_or_empty()).alias("text")),
        "toxicity-sample",
    )
    try:
        class_counts = dict(
            sample.rows.groupBy("toxic").agg(count_distinct(xxhash64("text"))).collect()
        )
        if len(class_counts) < 2:
            logger.warning(
                "there is no toxic example to learn from, so every document scores 0"
            )
            return ToxicityModel(
                SelectedFeatures(np.zeros(0, np.int64)), np.array([-math.inf])
            )
        features = _select_features(
            sample.rows, class_counts[True] / sum(class_counts.values())
        )
        toxic, unlabelled = _build_training_examples(sample.rows, features)
    finally:
        sample.drop()
    # Scale the penalty by one toxic example's weight in the risk, so regularization weakens as the sample grows.
    weights = fit_ensemble(
        toxic,
        unlabelled,
        len(features.keys),
        prior,
        REGULARIZATION * prior / len(toxic.sizes),
    )
    return ToxicityModel(features, weights)


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all but the held-out fold. Labels of 0 are used only to estimate the prior; null labels are ignored."""
    is_training = ~in_fold(HELD_OUT_FOLD, FOLDS)
    training_labels = (
        labels.filter(is_training)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .dropna()
    )
    prior = training_labels.agg(avg("toxic")).first()[0] or 0.0
    return fit_toxicity(
        documents.filter(is_training), training_labels.filter("toxic = 1"), prior
    )


def confirmed_toxic(labels: DataFrame) -> DataFrame:
    """Return the `doc_id` of each toxic example in the training folds used by `fit_on_labels`."""
    return labels.filter(~in_fold(HELD_OUT_FOLD, FOLDS) & (col("toxic") == 1)).select(
        "doc_id"
    )


def remove_toxic(
    documents: DataFrame, model: ToxicityModel, toxic_ids: DataFrame | None = None
) -> DataFrame:
    """Return the documents scoring below `TOXICITY_THRESHOLD`, unchanged. Duplicates, null and empty texts are kept.

    Documents whose `doc_id` is in `toxic_ids` are removed regardless of score. Null ids never match.
    """
    if toxic_ids is not None:
        flag_col = unique_column_name(documents, "is_confirmed")
        confirmed = (
            toxic_ids.select("doc_id")
            .dropna()
            .distinct()
            .withColumn("toxic", lit(True))
        )
        flagged = join_lookup(
            documents,
            col("doc_id"),
            WorkingTable(confirmed, "confirmed-toxic").rows,
            flag_col,
        )
        documents = flagged.filter(isnull(flag_col)).drop(flag_col)
    return documents.filter(model.score() < TOXICITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_on_labels(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id",
        in_fold(HELD_OUT_FOLD, FOLDS).alias("held_out"),
        model.score().alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
