"""Packs documents into fixed-length training sequences by concatenating their tokens and splitting the stream.

The first pass tokenizes each partition and records each document's token offset within it. Prefix sums of the
partition totals convert these to global offsets, and the second pass splits each document at sequence boundaries.
Neither pass shuffles tokens, and only the final sequence can be short.
"""

import os
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    struct,
    transform,
    when,
)

from perplake.llm.corpus import (
    Batches,
    WorkingTable,
    collection_literal,
    map_batches,
    read_table,
)
from perplake.llm.texts import Texts, slice_text_column
from perplake.llm.tokenization import worker_tokenizer

SEQUENCE_LENGTH = 1024
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4


def _encode_partition(definition: str, end_id: int, batches: Batches) -> Batches:
    token_offset = 0
    for batch in batches:
        for rows in slice_text_column(batch["text"]):
            ids, offsets = worker_tokenizer(definition).encode(batch["text"][rows])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "part": batch["part"][rows],
                    "before": token_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": Texts(ids.view(np.uint8), offsets * ID_BYTES).to_arrow(),
                }
            )
            token_offset += len(ids)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the token ids into chunks at sequence boundaries.

    Each output row is one chunk: its `doc_id` and the document's token count (`doc_tokens`); its `start` within the
    document and its `length`; its `sequence_id` and `offset` within that sequence; and its `ids` as little-endian
    unsigned 32-bit integers. Documents are packed in input order, including rows with null or duplicate document ids.
    Empty or null text produces only `end_id`. Other columns are dropped.

    `tokenizer_path` points to a byte-level BPE file from the `tokenizers` library and defaults to one in
    `$TOKENIZER_DIR`. The file is read on the driver and sent to the executors.
    """
    if length < 1:
        raise ValueError("length must be positive")
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "spark_partition_id() AS part"
    )
    schema = "doc_id long, part int, before long, doc_tokens long, ids binary"
    encoded = WorkingTable(
        map_batches(texts, partial(_encode_partition, definition, end_id), schema),
        "tokens",
    ).rows

    partition_totals = dict(encoded.groupBy("part").sum("doc_tokens").collect())
    partition_offsets = [
        0,
        *accumulate(
            partition_totals.get(part, 0)
            for part in range(max(partition_totals, default=0))
        ),
    ]
    with_offsets = encoded.withColumn(
        "first",
        collection_literal(partition_offsets, "array<long>")[col("part")]
        + col("before"),
    )

    # Referencing `ids` here makes the generated code load the column once per document instead of once per chunk.
    last_token = f"first + octet_length(ids) div {ID_BYTES} - 1"
    chunks = with_offsets.selectExpr(
        "*",
        f"explode(sequence(first div {length}, ({last_token}) div {length})) AS sequence_id",
    )
    chunk_start = f"greatest(first, sequence_id * {length})"
    chunk_length = (
        f"least(first + doc_tokens, (sequence_id + 1) * {length}) - {chunk_start}"
    )
    return chunks.selectExpr(
        "doc_id",
        "doc_tokens",
        f"{chunk_start} - first AS start",
        f"{chunk_length} AS length",
        "sequence_id",
        f"{chunk_start} % {length} AS offset",
        f"substring(ids, int(({chunk_start} - first) * {ID_BYTES} + 1), int(({chunk_length}) * {ID_BYTES})) AS ids",
    )


def assemble_sequences(
    chunks: DataFrame, *, length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with its `ids`, `n_tokens` (excluding padding) and `boundaries`.

    Each boundary maps an offset in the sequence to a range of a document, for building attention masks and tracing
    tokens to their source. A short sequence is padded to `length`, unless its own length is a power of two.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids")),
        lambda left, right: (left["offset"] - right["offset"]).cast("int"),
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length) * ID_BYTES
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            ids, padded_bytes.cast("int"), lit(padding_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("boundaries"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
