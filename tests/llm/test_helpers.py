import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from perplake.llm import parcels
from perplake.llm.corpus import SHUFFLE_CLEANUP_SETTING, WorkingTable, materialize_job
from perplake.llm.parcels import Parcel
from perplake.llm.texts import (
    NOT_WHITESPACE,
    HashIndex,
    Texts,
    Words,
    plain_words,
    slice_by_size,
)
from perplake.workspace import shared_folder

TEXTS = st.lists(
    st.none() | st.text("ab É\t\n., ’漢。\U00020000", max_size=12), max_size=6
)


def listed(words: Words) -> list[list[bytes]]:
    flat_words = [
        words.data[start : start + size].tobytes()
        for start, size in zip(words.starts, words.sizes, strict=True)
    ]
    return [
        flat_words[start:stop]
        for start, stop in zip(words.bounds, words.bounds[1:], strict=False)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_do_not_span_text_boundaries(texts):
    column = pa.array(["sliced away", *texts], pa.string())[1:]
    view = Texts.of(column)
    assert listed(view.words(NOT_WHITESPACE[view.data])) == [
        (text or "").encode().split() for text in texts
    ]
    expected = [
        [
            word.encode()
            for word in re.findall(r"[漢\U00020000]|[abé]+", (text or "").lower())
        ]
        for text in texts
    ]
    assert listed(plain_words(column)) == expected


def test_word_hashes_depend_only_on_content_at_any_length():
    words = [
        f"{'a' * size}{suffix}"
        for size in (0, 6, 7, 8, 15, 16, 62, 63, 64, 500)
        for suffix in "bc"
    ]
    first_hashes, second_hashes = np.split(
        plain_words(pa.array([" ".join(words), ", ".join(words)])).hashes(), 2
    )
    assert (first_hashes == second_hashes).all()
    assert len(set(first_hashes)) == len(words)


def test_slice_by_size_respects_limit_without_splitting_items():
    assert list(slice_by_size(np.array([2, 2, 1, 9, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_hash_index_finds_keys_and_handles_empty_index():
    hashes = np.array([7, 2**63 + 1, 64 + 7, 3], np.uint64)
    query_indices, key_indices = HashIndex(np.array([3, 2**63 + 1], np.uint64)).find(
        hashes
    )
    assert (query_indices.tolist(), key_indices.tolist()) == ([1, 3], [1, 0])
    assert not len(HashIndex(hashes[:0]).find(hashes)[0])


def deserialize_buckets(table: pa.Table) -> list[Parcel]:
    return [
        parcels.from_table(table.filter(pc.field("bucket") == bucket))
        for bucket in table["bucket"].unique()
    ]


def test_replies_preserve_request_order_for_compressed_and_uncompressed_parcels():
    requests = {
        sender: np.random.default_rng(sender).integers(2**64, size=999, dtype=np.uint64)
        for sender in (2**40, 5)
    }
    buckets = {
        sender: np.minimum(values % 300, 100) for sender, values in requests.items()
    }
    request_table = parcels.to_table(
        Parcel(buckets[sender], sender, [values]) for sender, values in requests.items()
    )
    assert (
        pc.min(request_table["entries"]).as_py()
        < parcels.MIN_COMPRESSED_ENTRIES
        < pc.max(request_table["entries"]).as_py()
    )
    reply_table = parcels.to_table(
        request.reply(request.arrays[0] / 2, request.arrays[0] % 2 > 0)
        for request in reversed(deserialize_buckets(request_table))
    )
    for reply in deserialize_buckets(reply_table):
        halves, is_odd = parcels.gather_replies(reply, buckets.pop(reply.bucket))
        assert (halves == requests[reply.bucket] / 2).all() and (
            is_odd == requests[reply.bucket] % 2
        ).all()
    assert not buckets
    assert (
        parcels.from_table(
            parcels.to_table([Parcel(requests[5][:0], 5, [requests[5][:0]])])
        )
        is None
    )


def test_working_tables_use_shared_folder_and_clean_up(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    first_table = WorkingTable(spark.range(3), "first")
    second_table = WorkingTable(first_table.rows, "second", replaces=first_table)
    assert all(
        shared_folder(spark).removeprefix("file://") in path
        for path in second_table.rows.inputFiles()
    )
    assert (second_table.rows.count(), first_table._folder.exists()) == (3, False)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


def test_materialize_job_keeps_result_and_deletes_working_tables(spark):
    working_tables = []

    def run_job():
        working_tables.append(WorkingTable(spark.range(3), "step"))
        return working_tables[0].rows

    result = materialize_job(run_job, "result")
    assert (result.rows.count(), working_tables[0]._folder.exists()) == (3, False)
