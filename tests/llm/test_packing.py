from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from perplake.llm import tokenization
from perplake.llm.packing import assemble_sequences, pack_documents, packed_pieces
from perplake.llm.tokenization import CachingTokenizer
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_edge_case_documents, make_documents_df

SPACES = (" ", "  ", "\n", "\t", "\xa0", "\u2003", "\u3000", "\x85", "\x1c")
WORDS = (
    "'s",
    "'",
    "the",
    " internationali",
    "É",
    "漢",
    "12",
    ".",
    "\0",
    "<|endoftext|>",
)
FRAGMENTS = st.sampled_from(SPACES + WORDS) | st.text(max_size=2)


@pytest.fixture(scope="module")
def caching(library) -> CachingTokenizer:
    """Return a tokenizer with a cache small enough to force frequent evictions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenization, "CACHE_SLOTS", 64)
        return CachingTokenizer(library.to_str())


def encode_token_ids(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_caching_tokenizer_matches_library_token_ids(library, caching, texts):
    ids, offsets = caching.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(library, text) for text in texts
    ]


def test_rejects_tokenizer_with_unsupported_normalizer(library):
    unsupported_tokenizer = Tokenizer.from_str(library.to_str())
    unsupported_tokenizer.normalizer = normalizers.Strip()
    with pytest.raises(ValueError, match="byte-level"):
        CachingTokenizer(unsupported_tokenizer.to_str())


def test_sequences_are_full_and_documents_round_trip_through_boundaries(spark, library):
    documents = make_edge_case_documents()
    length = 100
    pieces_df = pack_documents(
        make_documents_df(spark, documents, partitions=30), length=length, end_id=50_256
    )
    sequences = collect_sorted_rows(assemble_sequences(pieces_df, length=length))
    assert [row[:2] for row in sequences[:-1]] == [
        (sequence_id, length) for sequence_id in range(len(sequences) - 1)
    ]

    restored = []
    for _, n_tokens, packed_ids, boundaries in sequences:
        ids = np.frombuffer(packed_ids, "<u4").tolist()
        offset = 0
        for piece in boundaries:
            if piece.start == 0:
                restored.append([piece.doc_id])
            assert (piece.offset, piece.doc_id, piece.start) == (
                offset,
                restored[-1][0],
                len(restored[-1]) - 1,
            )
            restored[-1] += ids[offset : offset + piece.length]
            offset += piece.length
        assert offset == n_tokens
    assert Counter(map(tuple, restored)) == Counter(
        (doc_id, *encode_token_ids(library, text), 50_256) for doc_id, text in documents
    )


@pytest.mark.parametrize(
    ("count", "last"), [(0, []), (10, [[9, 9]]), (11, [[9, 9, 9, 7, 7, 7, 7, 7]])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, count, last):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, None)] * count), length=8, end_id=9
    )
    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, length=8, padding_id=7), "sequence_id", "ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in sequences[-1:]] == last


def test_packs_sample_corpus_contiguously(spark, sample_dir, library):
    documents = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array([*encode_token_ids(library, text), 0], "<u4")
        for doc_id, text in documents
    }
    position, packed_counts = 0, Counter()
    for piece in (
        packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset, piece.start) == (
            *divmod(position, 1024),
            packed_counts[piece.doc_id],
        )
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            crc32(token_ids[piece.start :][: piece.length].tobytes()),
        )
        assert 0 < piece.length <= 1024 - piece.offset
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
