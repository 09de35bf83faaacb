"""Cluster near-duplicate documents as connected components of SimHash fingerprints within a small Hamming distance.

Identical fingerprints are collapsed into one node before the search, so exact duplicates cost no more than one text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from perplake.llm.corpus import (
    MAX_ID,
    WorkingTable,
    join_lookup,
    document_key,
    read_table,
    text_udf,
)
from perplake.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_pairs
from perplake.llm.texts import NOT_WHITESPACE, Texts, sizes_to_offsets, concat_ranges
from perplake.operators.components import connected_components
from perplake.operators.joins import unique_column_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def fingerprints(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute each text's signed 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    A-Z are lower-cased, words are split on ASCII whitespace, and repeated shingles count each time. A text with fewer
    than `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    texts = Texts.of(pc.ascii_lower(column))
    word_mask = NOT_WHITESPACE[texts.data]
    words = texts.words(word_mask)
    normalized = np.insert(
        texts.data[word_mask], np.cumsum(words.sizes), ord(" ")
    ).tobytes()
    word_starts = sizes_to_offsets(words.sizes + 1)

    word_counts = np.diff(words.bounds)
    non_empty = np.flatnonzero(word_counts)
    shingle_counts = np.maximum(word_counts[non_empty] - shingle_words + 1, 1)
    shingle_starts = concat_ranges(words.bounds[non_empty], shingle_counts)
    shingle_stops = np.minimum(
        shingle_starts + shingle_words,
        np.repeat(words.bounds[non_empty + 1], shingle_counts),
    )
    spans = zip(
        word_starts[shingle_starts].data,
        (word_starts[shingle_stops] - 1).data,
        strict=True,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(normalized[start:stop], SEED) for start, stop in spans),
        np.uint64,
        len(shingle_starts),
    )

    result = np.zeros(len(column), np.uint64)
    offsets = sizes_to_offsets(shingle_counts)[:-1]
    for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & 1, offsets)
        result[non_empty] |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return result.view(np.int64)


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `document` key and `fingerprint`, and the lowest key in its cluster as `first`.

    Fingerprints within Hamming distance `max_distance` are linked, and a cluster is a connected component. Null and empty
    texts have fingerprint 0, which is linked like any other. Rows that share an id are clustered by their own texts.
    """
    fingerprint = text_udf(partial(fingerprints, shingle_words=shingle_words), "long")(
        "text"
    )
    keyed = documents.select(
        "doc_id", document_key().alias("document"), fingerprint.alias("fingerprint")
    )
    fingerprinted = WorkingTable(keyed, "fingerprints").rows

    node = F.min(struct("document", "fingerprint")).alias("node")
    nodes = WorkingTable(
        fingerprinted.groupBy("fingerprint").agg(node, count("*").alias("rows")),
        "distinct-fingerprints",
    )
    components = connected_components(find_hamming_pairs(nodes.rows, max_distance))
    near_matches = components.selectExpr(
        "node.fingerprint", "component.document AS first"
    )
    exact_matches = nodes.rows.filter("rows > 1").selectExpr(
        "fingerprint", "node.document AS first"
    )
    representatives = WorkingTable(
        near_matches.union(exact_matches)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first")),
        "classes",
    )
    nodes.drop()
    clustered = join_lookup(
        fingerprinted,
        col("fingerprint"),
        representatives.rows,
        "first",
        spread_by=["document"],
    )
    return clustered.withColumn("first", coalesce("first", "document"))


def keep_first_per_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep exactly one row per cluster from `cluster_near_duplicates`: the lowest id, even if that row is duplicated."""
    duplicates = (
        clusters.groupBy("document", "first")
        .count()
        .filter("document != first OR count > 1")
    )
    flags = WorkingTable(
        duplicates.selectExpr("document", "document = first AS is_first"),
        "near-duplicates",
    ).rows
    key_col = unique_column_name(documents, "document")
    is_first_col = unique_column_name(documents, "is_first")
    flagged = join_lookup(
        documents.withColumn(key_col, document_key()), col(key_col), flags, is_first_col
    )
    deduplicated = flagged.filter(col(is_first_col).isNull())
    if not flags.filter("is_first").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(is_first_col).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, is_first_col)


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        f"if(first.id = {MAX_ID}, doc_id, first.id) AS component_id",
    )
