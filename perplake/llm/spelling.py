"""Group spelling variants under their most common spelling to find typos and their corrections.

Two words are *neighbours* if their Levenshtein distance is 1. A word's canonical *form* is its most frequent neighbour,
provided that neighbour is substantially more frequent than the word itself. Its *root* is the end of the chain of forms.
Only distinct words are shuffled, never texts, and neighbours are found by their pivotal q-grams (see `pivotal`).
"""

import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from perplake.llm.corpus import (
    WorkingTable,
    join_lookup,
    document_key,
    read_table,
    materialize_job,
)
from perplake.llm.pivotal import (
    MAX_BUCKET_ENTRIES,
    MIN_WORD_LENGTH,
    find_one_edit_pairs,
)
from perplake.operators.joins import (
    bloom_lookup_join,
    union_by_name,
    adaptive_lookup_join,
    unique_column_name,
)
from perplake.workspace import ship_package

# Matches a run of ASCII and Latin-1 letters.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
TO_UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)


def extract_words(documents: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return `doc_id` and `word` for each maximal match of `pattern`, with A-Z lower-cased. Null texts yield no rows."""
    matches = documents.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    return matches.withColumn(
        "word", translate("word", ascii_uppercase, ascii_lowercase)
    )


def _with_canonical_forms(
    words: DataFrame, dominance: int, max_bucket_entries: int
) -> DataFrame:
    symmetrize_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    rank_expr = f"if(other_n >= {dominance} * n, (-other_n AS rarity, other AS word), NULL) AS rank"
    neighbours = (
        find_one_edit_pairs(words, max_bucket_entries)
        .selectExpr(symmetrize_expr)
        .selectExpr("word", "n", "1 AS near", rank_expr)
    )
    aggregates = (count("near").alias("n_near"), F.min("rank").alias("form"))
    best_forms = (
        union_by_name([words, neighbours]).groupBy("word", "n").agg(*aggregates)
    )
    return best_forms.selectExpr(
        "word", "form.word AS form", "n", "n_near", "-form.rarity AS form_n"
    )


def _resolve_root_forms(words: DataFrame) -> WorkingTable:
    """Find the `root` of each `form` that has a form itself. Pointer jumping doubles the distance covered per pass."""
    distinct_forms = words.selectExpr("form AS word").distinct()
    chained_forms = words.dropna(subset="form").join(
        distinct_forms, "word", "left_semi"
    )
    pointers = WorkingTable(
        chained_forms.selectExpr("word AS form", "form AS root", "true AS has_moved"),
        "form-chains",
    )
    while not pointers.rows.filter("has_moved").isEmpty():
        next_hops = pointers.rows.selectExpr("form AS root", "root AS further")
        joined = adaptive_lookup_join(
            pointers.rows, next_hops, ["root"], spread_by=["form"]
        )
        updated = joined.selectExpr(
            "form",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS has_moved",
        )
        pointers = WorkingTable(updated, "form-chains", replaces=pointers)
    return pointers


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    max_bucket_entries: int = MAX_BUCKET_ENTRIES,
) -> DataFrame:
    """Return one row per distinct `word` with at least `min_length` code points and `min_count` occurrences (`n`).

    `n_near` counts a word's neighbours among these words. `form` is the most frequent neighbour, with ties broken by
    code-point order, provided its count `form_n` is at least `dominance` times `n`. Otherwise both are null and the word
    is its own `root`. Duplicate rows count as separate occurrences, and null words and other columns are ignored. Words
    are compared in full regardless of length, and empty input gives an empty result.
    """
    if min_length < MIN_WORD_LENGTH or dominance < 2:
        raise ValueError(
            f"dominance must be at least 2, and min_length {MIN_WORD_LENGTH}, for two disjoint bigrams"
        )
    word_counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    frequent = WorkingTable(word_counts.filter(col("n") >= min_count), "frequent-words")
    words = materialize_job(
        lambda: _with_canonical_forms(frequent.rows, dominance, max_bucket_entries),
        "forms",
        frequent,
    ).rows
    # This join has no hot keys: a form has at most one neighbour per alphabet letter and position.
    with_roots = words.join(_resolve_root_forms(words).rows, "form", "left")
    return with_roots.select(
        "word",
        "form",
        coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _normalize_text(text: str, roots: dict[str, str]) -> str:
    def replace_word(match: re.Match) -> str:
        word = match[0]
        if (root := roots.get(word.translate(TO_LOWER))) is None:
            return word
        num_upper = len(root) if word.isupper() else int(word[0].isupper())
        return root[:num_upper].translate(TO_UPPER) + root[num_upper:]

    return re.sub(WORD_PATTERN, replace_word, text)


def _normalize_text_column(texts: pa.Array, roots: pa.Array) -> pa.Array:
    rows = (
        (text.as_py(), row_roots.as_py())
        for text, row_roots in zip(texts, roots, strict=True)
    )
    return pa.array(
        [
            _normalize_text(text, dict(row_roots)) if row_roots else None
            for text, row_roots in rows
        ],
        pa.string(),
    )


def normalize_spelling(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each `word` in `groups` with its `root` in the documents' `text`.

    A rare but correctly spelt word is also replaced if it has a common neighbour, so pass only groups that you trust,
    such as those built with a high `dominance`. Initial capitals and all-caps are preserved for A-Z.
    Text between words, null and empty texts, duplicate rows and other columns are unchanged. Only texts that need
    corrections are sent to the Python UDF. If a word has several roots, the first in sort order is used.
    """
    replacements = (
        groups.filter("root != word").groupBy("word").agg(F.min("root").alias("root"))
    )
    variants = WorkingTable(replacements, "variants")
    words = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )
    document_words = documents.select(
        document_key().alias("document"), explode(array_distinct(words)).alias("word")
    )
    misspelt = bloom_lookup_join(
        document_words, variants.rows, ["word"], spread_by=["document"]
    ).dropna(subset="root")
    root_maps = misspelt.groupBy("document").agg(
        expr("map_from_entries(collect_set((word, root))) AS roots")
    )
    corrections = WorkingTable(root_maps, "corrections", replaces=variants)
    roots_col = unique_column_name(documents, "roots")

    ship_package(documents.sparkSession)
    normalized_text = arrow_udf(_normalize_text_column, "string")(
        when(col(roots_col).isNotNull(), col("text")), roots_col
    )
    joined = join_lookup(documents, document_key(), corrections.rows, roots_col)
    return joined.withColumn("text", coalesce(normalized_text, "text")).drop(roots_col)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent word in the documents table with its canonical spelling."""
    return group_variants(extract_words(read_table(spark, data_dir, "documents")))
