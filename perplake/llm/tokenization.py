"""Byte-level BPE over a batch of texts, with each distinct word encoded only once."""

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from perplake.llm.texts import (
    LOW_BYTE_MASKS,
    NOT_WHITESPACE,
    Texts,
    sizes_to_offsets,
    read_uint64_windows,
    build_list_array,
    mix64,
    slice_text_column,
)

CACHE_SLOTS = 2**21
MAX_CACHED_BYTES = 15
MAX_CACHED_IDS = 8
WORDS_PER_CALL = 64
BYTES_PER_CALL = 2**16
# Lead bytes of characters that cannot be whitespace. All non-ASCII whitespace starts with C2, E1, E2 or E3.
IS_WORD_START_BYTE = np.array(
    [
        bytes([byte]).isalnum() or (byte > 0xC2 and not 0xE1 <= byte <= 0xE3)
        for byte in range(256)
    ]
)


def _flag_word_boundaries(texts: Texts) -> np.ndarray:
    """Flag each whitespace byte that is followed by a word in the same text. A token always starts there."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[:-2] = (
        ~NOT_WHITESPACE[texts.data[:-1]] & IS_WORD_START_BYTE[texts.data[1:]]
    )
    is_boundary[texts.bounds[1:] - 1] = False
    return is_boundary


def _build_cache_keys(words: Texts) -> np.ndarray:
    """Pack each word's first 15 bytes and length into two uint64s, which uniquely identify words of up to 15 bytes."""
    windows = read_uint64_windows(words.data, 8)
    starts = words.bounds[:-1]
    sizes = np.diff(words.bounds)
    head = windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    tail = windows[starts + 8] & LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return np.column_stack(
        [
            head,
            tail << np.uint64(8)
            | np.minimum(sizes, MAX_CACHED_BYTES + 1).astype(np.uint64),
        ]
    )


class CachingTokenizer:
    """Produces the same token ids as the `tokenizers` library, several times faster.

    Texts are split only where the library's pre-tokenizer always splits, and only cache misses are passed to the
    library. The cache is fixed-size and direct-mapped: each short word hashes to one slot and evicts the entry there.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder()
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        has_whitespace_tokens = any(
            re.search(r"\s", token.content) or token.lstrip or token.rstrip
            for token in added_tokens.values()
        )
        if tokenizer.normalizer or has_whitespace_tokens or not is_plain_byte_level:
            raise ValueError(
                "only a byte-level tokenizer that leaves its text unchanged is supported"
            )
        self._token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = (
                len(token.encode()) if token_id in added_tokens else len(token)
            )
        self._keys = np.zeros((CACHE_SLOTS, 2), np.uint64)
        self._counts = np.zeros(CACHE_SLOTS, np.uint8)
        self._ids = np.zeros(
            (CACHE_SLOTS, MAX_CACHED_IDS), np.min_scalar_type(len(self._token_bytes))
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets."""
        texts = Texts.of(column)
        is_boundary = _flag_word_boundaries(texts)
        is_boundary[texts.bounds] = True
        words = Texts(texts.data, np.flatnonzero(is_boundary))
        dict_encoded = words.to_arrow().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            token_offsets[np.searchsorted(words.bounds, texts.bounds)],
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each of the distinct `words`, encoding cache misses and updating the cache."""
        word_texts = Texts.of(words)
        columns = np.arange(MAX_CACHED_IDS)
        keys = _build_cache_keys(word_texts)
        slots = mix64(mix64(keys[:, 0]) + keys[:, 1]).view(np.int64) % len(self._keys)
        is_cached = (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        counts = self._counts[slots[hits]]
        id_chunks = [
            build_list_array(
                sizes_to_offsets(counts),
                self._ids[slots[hits]][columns < counts[:, None]].astype(np.uint32),
            )
        ]
        uncached_words = words.take(misses)
        id_chunks += (
            self._encode_words(Texts.of(uncached_words[rows]))
            for rows in slice_text_column(uncached_words, BYTES_PER_CALL)
        )
        ids = pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hits, misses]), kind="stable")
        )

        counts = ids.value_lengths().to_numpy()
        cacheable = np.flatnonzero(
            ~is_cached
            & (np.diff(word_texts.bounds) <= MAX_CACHED_BYTES)
            & (counts <= MAX_CACHED_IDS)
        )
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_insert = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_insert],
            counts[to_insert],
        )
        self._ids[target_slots] = (
            ids.flatten()
            .to_numpy()
            .take(sizes_to_offsets(counts)[to_insert, None] + columns, mode="clip")
        )
        return ids

    def _encode_words(self, words: Texts) -> pa.ListArray:
        """Encode many words per tokenizer call, then split the ids back into words using each token's byte length."""
        is_break = ~_flag_word_boundaries(words)[words.bounds]
        is_break[::WORDS_PER_CALL] = True
        sequences = (
            Texts(words.data, words.bounds[is_break])
            .to_arrow()
            .cast(pa.string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(
            sequences, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return build_list_array(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), words.bounds), ids
        )


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> CachingTokenizer:
    """Return this worker process's tokenizer, whose cache persists across tasks."""
    return CachingTokenizer(definition)
