"""Filter documents by quality, using heuristic rules and the likelihood ratio of trusted text to the raw corpus.

Unigrams and bigrams are hashed into buckets, and one multinomial each is fitted to the trusted and the raw documents
(the features of Xie et al., "Data selection for language models via importance resampling", NeurIPS 2023). A text's
score is its log-likelihood ratio per n-gram, compared against a fixed threshold. Only built-in functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from perplake.llm.corpus import (
    join_lookup,
    collection_literal,
    read_table,
    text_or_empty,
)
from perplake.operators.joins import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def _hash_words(words: Column | str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _double_window_hashes(hashes_col: str, width: int) -> Column:
    """Combine the hashes of all `width`-word windows into the hashes of all windows twice as wide."""
    count = greatest(size(hashes_col) - width, lit(0))
    return zip_with(
        F.slice(hashes_col, 1, count),
        F.slice(hashes_col, width + 1, count),
        lambda a, b: xxhash64(a, b),
    )


def _count_repeated_words(hashes_col: str) -> Column:
    """Count the words covered by a window whose hash occurs more than once in `hashes_col`."""

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, index - 1)["hash"],
                get(sorted_windows, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["place"])

    def add_coverage(acc: Column, position: Column) -> Column:
        word_count = acc["words"] + least(position - acc["place"], lit(REPEAT_WINDOW))
        return struct(word_count.alias("words"), position.alias("place"))

    indexed = transform(
        hashes_col,
        lambda value, position: struct(value.alias("hash"), position.alias("place")),
    )
    # A one-element array binds the sorted windows to a lambda variable, so they are not re-sorted on every reference.
    positions = transform(array(sort_array(indexed)), find_duplicate_positions)[0]
    coverage = aggregate(
        positions,
        struct(lit(0).alias("words"), lit(-REPEAT_WINDOW).alias("place")),
        add_coverage,
    )
    return when(
        size(array_distinct(hashes_col)) < size(hashes_col), coverage["words"]
    ).otherwise(0)


def fit_log_ratios(
    documents: DataFrame,
    trusted_ids: DataFrame,
    *,
    buckets: int = 2**14,
    smoothing: float = 20.0,
) -> list[float]:
    """Return each bucket's log ratio of n-gram frequency in trusted documents to n-gram frequency in all documents.

    Counts use every document, without sampling. `trusted_ids` has a `doc_id` column; nulls and duplicates are ignored.
    `smoothing` is added to each bucket's observed and expected trusted counts, which shrinks sparse buckets towards 0.
    All ratios are 0 if there is no trusted text.
    """
    trusted_flags = trusted_ids.select("doc_id", lit(1)).distinct()
    flagged = join_lookup(
        documents.select("doc_id", "text"), col("doc_id"), trusted_flags, "trusted"
    )
    hashed = flagged.select(
        coalesce("trusted", lit(0)).alias("trusted"),
        _hash_words(_words()).alias("words"),
    )
    # A plain explode would add a filter on the array size, which would tokenize every text twice.
    ngrams = hashed.select(
        "trusted",
        explode_outer(concat("words", _double_window_hashes("words", 1))).alias("gram"),
    )
    count_rows = (
        ngrams.groupBy(pmod("gram", buckets))
        .agg(F.sum("trusted"), F.count("*"))
        .collect()
    )
    counts = {
        bucket: (trusted, raw)
        for bucket, trusted, raw in count_rows
        if bucket is not None
    }
    trusted_fraction = sum(trusted for trusted, _ in counts.values()) / max(
        sum(raw for _, raw in counts.values()), 1
    )
    dense_counts = (counts.get(bucket, (0, 0)) for bucket in range(buckets))
    return [
        math.log((trusted + smoothing) / (raw * trusted_fraction + smoothing))
        for trusted, raw in dense_counts
    ]


def score_quality(
    documents: DataFrame, log_ratios: list[float], *, threshold: float = -0.08
) -> DataFrame:
    """Add quality metrics, the `log_ratio` in nats per n-gram (0 if there are no words) and a `kept` flag.

    The metrics are `n_words`; `word_chars`, the code points in those words; `n_symbols`; `n_dup_lines`, the non-blank
    lines that duplicate an earlier line; and `n_repeat_words`, the words covered by a repeated 8-word window.
    `base_failed` is true for texts with fewer than 20 words (including null and empty texts) or over 30% repeated words.
    A document is kept if it passes these rules and its ratio is at least `threshold`. Rows are scored on text alone.
    """
    base_names = ("words", "lines", "singles", "pairs", "fours", "eights")
    words, lines, unigrams, bigrams, fourgrams, eightgrams = temp_cols = [
        unique_column_name(documents, name) for name in base_names
    ]
    weights = collection_literal(log_ratios, "array<double>")

    def add_weight(acc: Column, ngram: Column) -> Column:
        return acc + weights[pmod(ngram, len(log_ratios))]

    non_blank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = documents.withColumns(
        {words: _words(), lines: non_blank_lines}
    ).withColumns(
        {
            "n_words": size(words).cast("long"),
            "word_chars": length(concat_ws("", words)).cast("long"),
            "n_symbols": regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).cast(
                "long"
            ),
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
            unigrams: _hash_words(words),
        }
    )
    with_ngrams = tokenized.withColumn(
        bigrams, _double_window_hashes(unigrams, 1)
    ).withColumn(fourgrams, _double_window_hashes(bigrams, 2))
    total_log_ratio = aggregate(concat(unigrams, bigrams), lit(0.0), add_weight)
    scored = with_ngrams.withColumn(
        eightgrams, _double_window_hashes(fourgrams, 4)
    ).withColumns(
        {
            "n_repeat_words": _count_repeated_words(eightgrams).cast("long"),
            "log_ratio": total_log_ratio
            / greatest(size(unigrams) + size(bigrams), lit(1)),
        }
    )
    fails_rules = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    flags = {
        "base_failed": fails_rules,
        "kept": ~fails_rules & (col("log_ratio") >= threshold),
    }
    return scored.withColumns(flags).drop(*temp_cols)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using documents labelled good as the trusted set."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    log_ratios = fit_log_ratios(
        documents, read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    return score_quality(documents, log_ratios).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "log_ratio"
    )
