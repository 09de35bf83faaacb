"""Encode a corpus as blocks of word ids, using a distributed vocabulary that need not fit on one machine.

Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended to each text. Words are identified
by a 64-bit hash, which also partitions the vocabulary into buckets. A word's id is `slot * buckets + bucket`. Slot 0 is
reserved for unknown words, and the rest are assigned by descending frequency because small ids pack more compactly.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from xxhash import xxh64_intdigest

from perplake.llm import parcels
from perplake.llm.corpus import Batches, WorkingTable, map_batches
from perplake.llm.parcels import Parcel
from perplake.llm.texts import (
    NOT_WHITESPACE,
    HashIndex,
    Texts,
    sizes_to_offsets,
    slice_text_column,
)

BLOCK_BYTES = 12 * 2**20
BLOCKS_PER_WORD_BUCKET = 4
WORD_ID_BITS = 32


class Vocabulary(NamedTuple):
    """Word hashes and counts, one `Parcel` per bucket, plus the number of distinct `words` and total `tokens`."""

    table: WorkingTable
    buckets: int
    words: int
    tokens: int


class TokenBlock(NamedTuple):
    """A block of documents whose `tokens` are dictionary-encoded as indices into the block-local `words` array."""

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    trains: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    words: np.ndarray


def _tokenize(column: pa.Array) -> pa.BinaryArray:
    """Tokenize all texts into a flat array. The end token is the empty string, so it cannot collide with a word."""
    texts = Texts.of(pc.ascii_lower(column))
    in_word = NOT_WHITESPACE[texts.data]
    words = texts.words(in_word)
    return Texts(
        texts.data[in_word],
        sizes_to_offsets(np.insert(words.sizes, words.bounds[1:], 0)),
    ).to_arrow()


def _iter_hashed_blocks(block_bytes: int, batches: Batches) -> Iterator[TokenBlock]:
    for batch in batches:
        for block_slice in slice_text_column(batch["text"], block_bytes):
            doc_ids, is_training, texts = batch[block_slice].columns
            encoded = pa.chunked_array(
                _tokenize(texts[rows]) for rows in slice_text_column(texts)
            ).dictionary_encode()
            tokens = np.concatenate(
                [chunk.indices.to_numpy() for chunk in encoded.chunks]
            )
            words = encoded.chunks[-1].dictionary.to_numpy(zero_copy_only=False)
            end_positions = np.flatnonzero(tokens == tokens[-1])
            yield TokenBlock(
                doc_ids.fill_null(0).to_numpy(),
                doc_ids.is_null().to_numpy(zero_copy_only=False),
                is_training.to_numpy(zero_copy_only=False),
                np.diff(end_positions, prepend=-1),
                tokens,
                np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)),
            )


def _select_text_columns(documents: DataFrame, is_training: Column) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"),
        coalesce(is_training, lit(False)).alias("trains"),
        "text",
    )


def _count_words(block_bytes: int, buckets: int, batches: Batches) -> Batches:
    for block in _iter_hashed_blocks(block_bytes, batches):
        counts = np.bincount(block.tokens).astype(np.uint32)
        yield from parcels.to_table(
            [Parcel(block.words % buckets, None, [block.words, counts])]
        ).to_batches()


def _assign_word_ids(buckets: int, bucket: int, tallies: Parcel) -> Iterator[Parcel]:
    hashes, counts = parcels.sum_by_key(*tallies.arrays)
    if (len(hashes) + 1) * buckets > 2**WORD_ID_BITS:
        raise OverflowError(f"the vocabulary needs numbers of over {WORD_ID_BITS} bits")
    order = np.argsort(-counts, kind="stable")
    slots = [np.insert(hashes[order], 0, 0), np.insert(counts[order], 0, 0)]
    yield Parcel(bucket, None, slots, totals=[len(hashes), counts.sum()])


def build_vocabulary(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> Vocabulary:
    """Build a vocabulary by counting every token in `documents`."""
    buckets = parcels.compute_num_buckets(
        documents, block_bytes * BLOCKS_PER_WORD_BUCKET
    )
    word_counts = map_batches(
        _select_text_columns(documents, lit(True)),
        partial(_count_words, block_bytes, buckets),
        parcels.SCHEMA,
    )
    table = parcels.store(
        parcels.cogroup_by_bucket([word_counts], partial(_assign_word_ids, buckets)),
        "vocabulary",
    )
    return Vocabulary(table, buckets, *map(int, parcels.sum_totals(table.rows, 2)))


def _pack_blocks(block_bytes: int, batches: Batches) -> Batches:
    for block_id, block in enumerate(
        _iter_hashed_blocks(block_bytes, batches), TaskContext.get().partitionId() << 32
    ):
        yield from parcels.to_table([Parcel(block_id, None, block)]).to_batches()


def _request_word_ids(buckets: int, block: Parcel) -> Iterator[Parcel]:
    hashes = TokenBlock(*block.arrays).words
    yield Parcel(hashes % buckets, block.bucket, [hashes])


def _lookup_word_ids(
    buckets: int, bucket: int, known: Parcel | None, questions: Parcel | None
) -> Iterator[Parcel]:
    if questions:
        (query_hashes,), vocab_hashes = questions.arrays, (
            known.arrays[0] if known else np.zeros(0, np.uint64)
        )
        order = np.argsort(vocab_hashes)
        slots = np.zeros(len(query_hashes), np.int64)
        query_indices, vocab_indices = HashIndex(vocab_hashes[order]).find(query_hashes)
        slots[query_indices] = order[vocab_indices]
        yield questions.reply((slots * buckets + bucket).astype(np.uint32))


def _apply_word_ids(
    buckets: int, number: int, hashed: Parcel, replies: Parcel
) -> Iterator[Parcel]:
    block = TokenBlock(*hashed.arrays)
    (word_ids,) = parcels.gather_replies(replies, block.words % buckets)
    yield Parcel(number, None, block._replace(words=word_ids))


def encode_corpus(
    documents: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    block_bytes: int = BLOCK_BYTES,
) -> WorkingTable:
    """Encode documents as one `Parcel` per `TokenBlock`, with `words` as ids. `is_training` flags the training rows."""
    packed = map_batches(
        _select_text_columns(documents, is_training),
        partial(_pack_blocks, block_bytes),
        parcels.SCHEMA,
    )
    hashed = parcels.store(packed, "hashed-blocks")
    buckets = vocabulary.buckets
    requests = parcels.flat_map(hashed.rows, partial(_request_word_ids, buckets))
    replies = parcels.cogroup_by_bucket(
        [vocabulary.table.rows, requests], partial(_lookup_word_ids, buckets)
    )
    encoded = parcels.store(
        parcels.cogroup_by_bucket(
            [hashed.rows, replies], partial(_apply_word_ids, buckets)
        ),
        "encoded-blocks",
    )
    hashed.drop()
    return encoded
