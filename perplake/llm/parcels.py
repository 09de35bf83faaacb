"""Shuffles NumPy arrays in blocks, for stages with one entry per token where a row per entry would be too expensive.

A task serializes all of its entries for a bucket into a single row, a `Parcel`, similar to the factor blocks in MLlib's
ALS, and Spark groups the parcels by bucket. Each task sends a key only once, so a bucket receives even a hot key at
most once per sender.

Large parcels are compressed. Parcels shrink as the number of buckets grows, so small ones are split and concatenated
with vectorized operations. In the worst case, this costs the same as shuffling one row per entry.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from perplake.llm.corpus import Batches, WorkingTable, map_batches, text_or_empty
from perplake.llm.texts import (
    ROW_OVERHEAD_BYTES,
    Texts,
    sizes_to_offsets,
    build_list_array,
    run_starts_to_offsets,
    flag_run_starts,
)

ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "sender": pa.int64(),
        "entries": pa.int64(),
        "dtypes": pa.string(),
        "arrays": pa.list_(pa.binary()),
        "totals": pa.list_(pa.float64()),
    }
)
SCHEMA = from_arrow_schema(ARROW_SCHEMA)
MIN_COMPRESSED_ENTRIES = 256
# Parcels are large and already compressed. Small row groups limit how many are buffered by readers and writers.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


class Parcel(NamedTuple):
    """A message of arrays addressed to a `bucket`, from a `sender` that may expect a reply.

    `totals` holds metrics to be aggregated by `sum_totals`.

    If `bucket` is an array, each entry is routed to its corresponding bucket. A bucket receives all such entries as a
    single parcel, sorted by sender, with `sender` as a per-entry array.
    """

    bucket: int | np.ndarray
    sender: int | np.ndarray | None
    arrays: Sequence[np.ndarray]
    totals: Sequence[float] = ()

    def reply(self, *arrays: np.ndarray) -> "Parcel":
        return Parcel(self.sender, self.bucket, arrays)


def _compress_array(array: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each byte plane separately (byte stream split), since the high-order bytes rarely vary."""
    stream = compressor.compressobj(size=array.nbytes)
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _decompress_array(
    payload: pa.BinaryScalar, dtype: np.dtype, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.frombuffer(
        decompressor.decompress(payload.as_buffer()), np.uint8
    ).reshape(dtype.itemsize, -1)
    return np.stack(planes, axis=1).view(dtype).ravel()


def _argsort_buckets(buckets: np.ndarray) -> np.ndarray:
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )


def _build_record_batch(
    parcel: Parcel,
    buckets: Sequence[int],
    sizes: Sequence[int | None],
    arrays: Sequence,
) -> pa.RecordBatch:
    dtypes = "".join(array.dtype.char for array in parcel.arrays)
    constants = {
        "sender": parcel.sender,
        "dtypes": dtypes,
        "totals": list(map(float, parcel.totals)),
    }
    scalars = {
        name: pa.scalar(value, ARROW_SCHEMA.field(name).type)
        for name, value in constants.items()
    }
    columns = {name: pa.repeat(value, len(buckets)) for name, value in scalars.items()}
    return pa.record_batch(
        columns | {"bucket": buckets, "entries": sizes, "arrays": arrays}, ARROW_SCHEMA
    )


def _serialize_parcel(parcel: Parcel, compressor: zstandard.ZstdCompressor) -> Batches:
    if np.isscalar(parcel.bucket):
        yield _build_record_batch(
            parcel,
            [parcel.bucket],
            [None],
            [[_compress_array(array, compressor) for array in parcel.arrays]],
        )
        return
    order = _argsort_buckets(parcel.bucket)
    offsets = run_starts_to_offsets(flag_run_starts(parcel.bucket[order]))
    buckets, sizes = parcel.bucket[order[offsets[:-1]]], np.diff(offsets)
    is_large = sizes >= MIN_COMPRESSED_ENTRIES
    if is_large.any():
        bucket_indices = (
            order[offsets[i] : offsets[i + 1]] for i in np.flatnonzero(is_large)
        )
        compressed = [
            [_compress_array(array[indices], compressor) for array in parcel.arrays]
            for indices in bucket_indices
        ]
        yield _build_record_batch(
            parcel, buckets[is_large], sizes[is_large], compressed
        )
    if not is_large.all():
        indices, buckets, sizes = (
            order[np.repeat(~is_large, sizes)],
            buckets[~is_large],
            sizes[~is_large],
        )
        columns = [
            Texts(
                array[indices].view(np.uint8), sizes_to_offsets(sizes) * array.itemsize
            ).to_arrow()
            for array in parcel.arrays
        ]
        row_major = pa.concat_arrays(columns).take(
            np.arange(len(columns) * len(sizes)).reshape(len(columns), -1).T.ravel()
        )
        yield _build_record_batch(
            parcel,
            buckets,
            sizes,
            build_list_array(np.arange(len(sizes) + 1) * len(columns), row_major),
        )


def to_table(parcels: Iterable[Parcel]) -> pa.Table:
    compressor = zstandard.ZstdCompressor(level=1)
    batches = (
        batch for parcel in parcels for batch in _serialize_parcel(parcel, compressor)
    )
    return pa.Table.from_batches(batches, ARROW_SCHEMA)


def from_table(table: pa.Table) -> Parcel | None:
    """Deserialize one bucket's rows into a parcel, or return None if there are none. Row order does not matter."""
    if not len(table):
        return None
    decompressor = zstandard.ZstdDecompressor()
    bucket = table["bucket"][0].as_py()
    dtypes = list(map(np.dtype, table["dtypes"][0].as_py()))
    if table["entries"].null_count:
        (payloads,) = table["arrays"]
        return Parcel(
            bucket,
            None,
            [
                _decompress_array(*args, decompressor)
                for args in zip(payloads, dtypes, strict=True)
            ],
        )

    table = table.sort_by("sender")
    sizes, arrays = table["entries"].to_numpy(), []
    is_large = sizes >= MIN_COMPRESSED_ENTRIES
    compressed, uncompressed = (
        table["arrays"].filter(mask).combine_chunks() for mask in (is_large, ~is_large)
    )
    compressed_mask = np.repeat(is_large, sizes)
    for i, dtype in enumerate(dtypes):
        arrays.append(array := np.empty(len(compressed_mask), dtype))
        parts = (
            _decompress_array(payload, dtype, decompressor)
            for payload in pc.list_element(compressed, i)
        )
        array[compressed_mask] = np.concatenate([array[:0], *parts])
        array[~compressed_mask] = Texts.of(pc.list_element(uncompressed, i)).data.view(
            dtype
        )
    return Parcel(
        bucket,
        (
            None
            if table["sender"].null_count
            else np.repeat(table["sender"].to_numpy(), sizes)
        ),
        arrays,
    )


def gather_replies(replies: Parcel, buckets: np.ndarray) -> list[np.ndarray]:
    """Return the reply arrays in the original request order, given the `buckets` the entries were sent to."""
    inverse_order = np.empty(len(buckets), np.int64)
    inverse_order[_argsort_buckets(buckets)] = np.arange(len(buckets))
    return [array[inverse_order] for array in replies.arrays]


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(flag_run_starts(keys))
    return keys[group_starts], np.add.reduceat(
        counts[order], group_starts, dtype=np.int64
    )


def flat_map(
    parcels: DataFrame, func: Callable[[Parcel], Iterable[Parcel]]
) -> DataFrame:
    """Apply `func` to each single-bucket parcel and flatten the results, without a shuffle."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(len(batch)):
                yield from to_table(
                    func(from_table(pa.table(batch.slice(i, 1))))
                ).to_batches()

    return map_batches(parcels, process_partition, SCHEMA)


def cogroup_by_bucket(
    inputs: Sequence[DataFrame], func: Callable, schema: str | None = None
) -> DataFrame:
    """Call `func` once per bucket with the bucket id and each input's parcel for that bucket (None if absent).

    `func` must return parcels, or an Arrow table if `schema` is given.
    """

    def process_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        input_parcels = (
            from_table(table.filter(pc.equal(table["input"], i)))
            for i in range(num_inputs)
        )
        result = func(key[0].as_py(), *input_parcels)
        return result if schema else to_table(result)

    num_inputs = len(inputs)
    tagged_inputs = (df.withColumn("input", lit(i)) for i, df in enumerate(inputs))
    return (
        reduce(DataFrame.union, tagged_inputs)
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema or SCHEMA)
    )


def store(
    parcels: DataFrame, name: str, replaces: WorkingTable | None = None
) -> WorkingTable:
    return WorkingTable(parcels, name, replaces, **PARQUET_OPTIONS)


def sum_totals(parcels: DataFrame, num_totals: int) -> tuple[float, ...]:
    return tuple(
        parcels.selectExpr(
            *(f"coalesce(sum(get(totals, {i})), 0)" for i in range(num_totals))
        ).first()
    )


def compute_num_buckets(documents: DataFrame, bucket_bytes: int) -> int:
    """Return a bucket count of one per `bucket_bytes` of text, so that bucket size does not grow with the corpus."""
    total_bytes = documents.agg(
        F.sum(octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES)
    ).first()[0]
    return math.ceil((total_bytes or 1) / bucket_bytes)
