"""Two-stage language identification: predict the language family, then the language within that family.

Features that separate Spanish from German do little to separate it from Portuguese. The model therefore has a
one-vs-rest linear support vector machine (SVM) per family and a one-vs-one SVM per pair of related languages. The
language with the most pairwise wins is predicted. Each SVM is trained in its own task on a bounded sample, and
documents are then classified map-side, without a shuffle.
"""

import logging
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    inline,
    pmod,
    row_number,
    xxhash64,
)

from perplake.llm.corpus import collection_literal, in_fold, read_table, text_udf
from perplake.llm.svm import SparseRows, margin_to_probability, fit_svm
from perplake.llm.texts import (
    sizes_to_offsets,
    decode_code_points,
    build_list_array,
    run_starts_to_offsets,
    flag_run_starts,
)
from perplake.operators.joins import unique_column_name
from perplake.operators.versions import get_latest_records

logger = logging.getLogger(__name__)

# Groups of related languages, by their ISO 639-1 codes.
LANGUAGE_FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne or pa si ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv mg ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt ti",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
    "Uralic": "et fi hu",
}
UNDETERMINED = "und"
HELD_OUT_FOLD, FOLDS = 2, 4
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
# An odd multiplier that mixes bits well: about 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SVM_COST = 10.0
# The model is shipped to every executor, and this many SVMs take 128 MB.
MAX_MACHINES = 512
FEATURE_VECTOR_TYPE = "struct<features: array<int>, values: array<float>>"

type Family = tuple[str, ...]


@cache
def _letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Return a unit-norm vector per text: the square roots of the relative frequencies of its hashed letter n-grams.

    Letters are lowercased, and each run of non-letters, including the text boundaries, becomes a single space. A text
    with no letters gets an empty row. Supports at most 2^16 texts per call.
    """
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    code_points, text_offsets = decode_code_points(
        pc.binary_join_element_wise(
            space, pc.utf8_lower(texts.fill_null("")), space, empty
        )
    )
    is_letter = _letter_mask()[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[text_offsets[:-1]] = np.logical_or.reduceat(is_letter, text_offsets[:-1])
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(text_offsets)
    )[keep_mask]
    symbols = (code_points * is_letter)[keep_mask] + np.uint32(1)

    hashes = np.zeros_like(symbols)
    keys_by_length = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[: len(symbols[offset:])] + symbols[offset:]) * HASH_MULTIPLIER
        packed_keys = row_ids[offset:] | hashes >> (32 - FEATURE_BITS)
        keys_by_length.append(
            packed_keys[row_ids[offset:] == row_ids[: len(packed_keys)]]
        )
    packed_keys = np.sort(np.concatenate(keys_by_length))
    run_offsets = run_starts_to_offsets(flag_run_starts(packed_keys))
    counts = np.diff(run_offsets)
    packed_keys = packed_keys[run_offsets[:-1]]
    row_ids = (packed_keys >> FEATURE_BITS).astype(np.int64)
    frequencies = counts / np.bincount(row_ids, counts)[row_ids]
    features = (packed_keys % 2**FEATURE_BITS).astype(np.int32)
    return SparseRows(
        sizes_to_offsets(np.bincount(row_ids, minlength=len(texts))),
        features,
        np.sqrt(frequencies, dtype=np.float32),
    )


def _binary_class_splits(families: Sequence[Family]) -> Iterator[tuple[Family, Family]]:
    """Yield each SVM's (positive, negative) languages: one-vs-rest per family, then one-vs-one within each family."""
    for family in families:
        yield family, tuple(
            language for other in families if other != family for language in other
        )
    for family in families:
        yield from combinations(zip(family), 2)


def _one_vs_one_vote(
    margins: np.ndarray, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given all pairwise margins, return the language with the most votes and its lowest pairwise probability.

    That probability also breaks ties.
    """
    votes = np.zeros((len(margins), num_languages))
    min_probs = np.ones((len(margins), num_languages))
    for pair, margin in zip(
        combinations(range(num_languages), 2), margins.T, strict=True
    ):
        for language, signed_margin in zip(pair, (margin, -margin), strict=True):
            votes[:, language] += signed_margin > 0
            min_probs[:, language] = np.minimum(
                min_probs[:, language], margin_to_probability(signed_margin)
            )
    winners = (2 * votes + min_probs).argmax(axis=1)
    return winners, min_probs[np.arange(len(margins)), winners]


class LanguageModel(NamedTuple):
    """A trained classifier: its languages grouped by family, and one row of `weights` per binary SVM."""

    families: Sequence[Family]
    weights: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, with a score of P(family) * P(language | family)."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = extract_ngram_features(texts)
            weight_offset = len(self.families)
            family_margins = features.margins(self.weights[:weight_offset])
            predicted_family = np.where(
                np.diff(features.bounds) > 0, family_margins.argmax(axis=1), -1
            )
            for family_idx, family in enumerate(self.families):
                in_family = predicted_family == family_idx
                num_pairs = len(family) * (len(family) - 1) // 2
                pairwise_margins = features.select(in_family).margins(
                    self.weights[weight_offset : weight_offset + num_pairs]
                )
                winners, probs = _one_vs_one_vote(pairwise_margins, len(family))
                languages[in_family] = np.array(family, object)[winners]
                scores[in_family] = probs * margin_to_probability(
                    family_margins[in_family, family_idx]
                )
                weight_offset += num_pairs
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, str]
) -> list[Family]:
    family_by_code = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    languages_by_family = defaultdict(list)
    for language in sorted(languages):
        code = language.replace("_", "-").partition("-")[0].lower()
        languages_by_family[
            family_by_code.get(language) or family_by_code.get(code) or (code,)
        ].append(language)
    return [tuple(members) for members in languages_by_family.values()]


def _feature_vector_column(texts: pa.Array) -> pa.StructArray:
    row_offsets, *columns = extract_ngram_features(texts)
    return pa.StructArray.from_arrays(
        [build_list_array(row_offsets, column) for column in columns],
        ["features", "values"],
    )


def _fit_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("ticket", "ascending"), ("lang", "ascending")])
    features, values = (
        examples[name].combine_chunks() for name in ("features", "values")
    )
    row_offsets = sizes_to_offsets(features.value_lengths().to_numpy())
    feature_matrix = SparseRows(
        row_offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
    weights = fit_svm(
        feature_matrix, examples["sign"].to_numpy(), 2**FEATURE_BITS, SVM_COST
    )
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype("<f4").tobytes()],
        }
    )


def fit_language_model(
    documents: DataFrame,
    *,
    max_examples: int = 2_000,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a language classifier on the documents with a non-null `lang` and at least one letter in `text`.

    Each class of an SVM gets up to about `max_examples` full texts, split evenly among its languages. Texts are sampled
    and deduplicated by hash. `families` lists related languages by full label or by primary code, such as `pt` for
    `pt-BR`; any other code forms its own family. Raises `ValueError` if the languages need more than `MAX_MACHINES`
    SVMs. With no training data, the model classifies every text as undetermined.
    """
    labelled_df = documents.select("lang", "text", xxhash64("text").alias("ticket"))
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts_by_language = dict(
        labelled_df.groupBy("lang")
        .agg(approx_count_distinct("ticket"))
        .take(MAX_MACHINES + 2)
    )
    language_groups = _group_by_family(list(counts_by_language), families)
    class_splits = list(_binary_class_splits(language_groups))
    if len(class_splits) > MAX_MACHINES:
        raise ValueError(
            f"these languages need over {MAX_MACHINES} machines; give smaller families or fewer languages"
        )
    if not class_splits:
        logger.warning(
            "there is no labelled text to learn from, so every language is undetermined"
        )
        return LanguageModel([], np.zeros((0, 2**FEATURE_BITS), np.float32))

    svm_assignments = defaultdict(list)
    for svm_idx, class_split in enumerate(class_splits):
        for sign, class_languages in zip((1, -1), class_split, strict=True):
            for language in class_languages:
                svm_assignments[language].append(
                    {
                        "machine": svm_idx,
                        "sign": sign,
                        "quota": ceil(max_examples / len(class_languages)),
                    }
                )
    # Pre-sample by hash, so only about twice the required texts per language reach the task that ranks them.
    sample_bucket = pmod(
        "ticket",
        collection_literal(counts_by_language, "map<string, long>")[col("lang")] + 1,
    )
    sampled_df = get_latest_records(
        labelled_df.filter(sample_bucket < 2 * max_examples),
        ["lang", "ticket"],
        ["ticket"],
    )
    features_df = sampled_df.select(
        "lang",
        "ticket",
        text_udf(_feature_vector_column, FEATURE_VECTOR_TYPE)("text").alias("profile"),
    )
    assignments_type = (
        "map<string, array<struct<machine: int, sign: int, quota: long>>>"
    )
    examples_df = features_df.withColumn(
        "place", row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    ).select(
        "lang",
        "ticket",
        "place",
        "profile.*",
        inline(collection_literal(svm_assignments, assignments_type)[col("lang")]),
    )
    examples_by_svm = (
        examples_df.filter("place <= quota")
        .repartitionById(len(class_splits), "machine")
        .groupBy("machine")
    )
    weights = np.zeros((len(class_splits), 2**FEATURE_BITS), np.float32)
    for svm_idx, weight_bytes in examples_by_svm.applyInArrow(
        _fit_svm, "machine int, weights binary"
    ).collect():
        weights[svm_idx] = np.frombuffer(weight_bytes, "<f4")
    return LanguageModel(language_groups, weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its confidence `score` (0 to 1), based only on the full `text`.

    Null texts and texts with no letters get `und` with a score of 0. Each task needs memory of about 50 times the size
    of the longest text.
    """
    prediction_col = unique_column_name(documents, "language")
    predictions_df = documents.withColumn(
        prediction_col,
        text_udf(model.classify, "struct<lang_pred: string, score: double>")("text"),
    )
    return predictions_df.withColumns(
        {field: col(prediction_col)[field] for field in ("lang_pred", "score")}
    ).drop(prediction_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(HELD_OUT_FOLD, FOLDS)
    )
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")
