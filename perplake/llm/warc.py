"""Write pages as WARC files, make those files seekable, and read records through their index.

A WARC file compressed as a single gzip stream can only be read sequentially. Normalisation decompresses it once and
rewrites each record as a separate gzip member, with a sidecar index of member offsets. The result is still a valid
`.warc.gz`, but it supports random access to records and can be split across tasks.

Each step takes and returns a *manifest*, a table of files. Only successful tasks add to it, so orphaned files from
failed tasks are never read. Executors access the files through Arrow's file systems.
"""

import gzip
import json
import logging
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader, BytesIO
from itertools import chain, groupby, islice
from operator import itemgetter
from posixpath import basename
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_hexdigest

from perplake.llm.corpus import (
    Batches,
    WorkingTable,
    join_lookup,
    map_batches,
    read_table,
    text_or_empty,
)
from perplake.llm.texts import slice_text_column
from perplake.llm.warc_format import (
    BUFFER_BYTES,
    create_file,
    format_record,
    open_file,
    payload_digest,
    read_records,
)
from perplake.sinks.files import SharedPath
from perplake.workspace import resolve_run_folder

logger = logging.getLogger(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BATCH_BYTES = 4 * 2**20
ROW_OVERHEAD_BYTES = 512

INDEX_SCHEMA = "path string, offset long, length long, record_id string, record_type string, url string"
RECORD_SCHEMA = (
    "path string, offset long, record_id string, record_type string, url string, page_id long, refers_to string, "
    "stated_digest string, payload_digest string, payload_bytes long, payload binary"
)


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through `transform` as dicts. The largest input column must come first."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(batches: Batches) -> Batches:
        chunks = (
            batch[row_slice].to_pylist()
            for batch in batches
            for row_slice in slice_text_column(batch[0])
        )
        buffer, buffered_bytes = [], 0
        for row in transform(chain.from_iterable(chunks)):
            buffer.append(row)
            buffered_bytes += ROW_OVERHEAD_BYTES + len(row.get("payload") or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(df, transform_batches, schema)


def _repartition_one_row_per_task(work: DataFrame) -> DataFrame:
    return work.repartitionByRange(max(work.count(), 1), *work.columns)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}:{digest}')}>"


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = payload_digest(page["payload"])
    is_revisit = page["first_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["first_id"], digest) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _write_partition(
    folder: str, date: str, archive_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    records = (_format_page_record(page, date) for page in pages)
    for first_record in records:
        path = f"{folder}/pages-{uuid4().hex}.warc.gz"
        uncompressed_bytes = 0
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=GZIP_WBITS)
        with create_file(path) as archive:
            for record in chain([first_record], records):
                archive.write(compressor.compress(record))
                uncompressed_bytes += len(record)
                if uncompressed_bytes >= archive_bytes:
                    break
            archive.write(compressor.flush())
        yield {"path": path}


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to single-stream gzip WARC files and return each file's `path`.

    Each row becomes one record. Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest id is
    stored as a response and the others as revisits of it. Rows tied for the lowest id are all responses sharing one
    record id, and null ids sort last. Null html becomes an empty payload and a null URL becomes `about:blank`. Other
    columns are ignored. Files roll over once they reach `archive_bytes` before compression.
    """
    payloads = pages.select(
        text_or_empty("html").cast("binary").alias("payload"), "page_id", "url"
    )
    digest = sha2("payload", 256)
    candidates = payloads.where(length("payload") >= min_revisit_bytes)
    groups = candidates.groupBy(digest.alias("digest")).agg(
        F.min("page_id").alias("first_id"), count("*").alias("pages")
    )
    originals = WorkingTable(
        groups.where("pages > 1").drop("pages"), "repeated-payloads"
    )
    with_first_id = join_lookup(
        payloads, digest, originals.rows, "first_id", spread_by=["page_id", "url"]
    )

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_partition,
        SharedPath(pages.sparkSession, folder).uri,
        date,
        archive_bytes,
    )
    manifest = WorkingTable(
        _map_rows(with_first_id, write, "path string"), "written-archives"
    )
    originals.drop()
    return manifest.rows


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return a manifest of the files in a folder or matching a glob."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("_metadata.file_path AS path")
    )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    path = f"{folder}/{xxh64_hexdigest(source.encode())}-{basename(source).removesuffix('.gz')}.gz"
    result = {
        "source": source,
        "path": path,
        "index": f"{path}.idx",
        "records": 0,
        "bytes": 0,
        "damage": None,
    }
    with open_file(source) as raw, create_file(result["index"]) as index, create_file(
        path
    ) as archive:
        is_gzip = raw.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        raw.seek(0)
        try:
            for record in read_records(
                gzip.GzipFile(fileobj=raw)
                if is_gzip
                else BufferedReader(raw, BUFFER_BYTES)
            ):
                member = zlib.compress(bytes(record), level, GZIP_WBITS)
                entry = {
                    "offset": result["bytes"],
                    "length": len(member),
                    "record_id": record.fields.get("warc-record-id"),
                    "record_type": record.fields.get("warc-type"),
                    "url": record.fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                result["records"] += 1
                result["bytes"] += len(member)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            result["damage"] = str(error)
    return result


def normalise_archives(
    manifest: DataFrame, folder: str, *, level: int = 4, strict: bool = True
) -> DataFrame:
    """Rewrite each file in `manifest` to `folder` with one gzip member per record and a sidecar index.

    Input may be single-stream gzip, per-record gzip or uncompressed; records are copied byte for byte. The sidecar has
    a JSON line per record with `offset`, `length`, `record_id`, `record_type` and `url`. Null and duplicate paths are
    ignored. The returned manifest has each file's `source`, `path`, `index`, `records` and `bytes`.

    A corrupt file fails the job. With `strict=False`, records before the error are kept and `damage` holds the message.
    """
    normalise = partial(
        _normalise_archive,
        folder=SharedPath(manifest.sparkSession, folder).uri,
        level=level,
    )
    sources = _repartition_one_row_per_task(manifest.select("path").dropna().distinct())
    schema = "source string, path string, index string, records long, bytes long, damage string"
    results = _map_rows(
        sources, lambda files: (normalise(file["path"]) for file in files), schema
    )
    normalised = WorkingTable(results, "normalised-archives").rows
    if corrupt_file := normalised.where("damage IS NOT NULL").first():
        if strict:
            raise ValueError(f"{corrupt_file.source} is damaged: {corrupt_file.damage}")
        logger.warning(
            "some archives are damaged, such as %s: %s",
            corrupt_file.source,
            corrupt_file.damage,
        )
    return normalised


def _read_index_entries(work: Iterator[dict]) -> Iterator[dict]:
    """Yield each sidecar's index entries, limited to the range [`first`, `stop`) when given."""
    for task in work:
        with open_file(task["index"]) as index:
            for line in islice(
                BufferedReader(index, BUFFER_BYTES), task.get("first"), task.get("stop")
            ):
                yield json.loads(line) | {"path": task["path"]}


def _fetch_partition_records(
    with_payloads: bool, entries: Iterator[dict]
) -> Iterator[dict]:
    for path, file_entries in groupby(entries, key=itemgetter("path")):
        with open_file(path) as raw:
            archive = BufferedReader(raw, BUFFER_BYTES)
            for entry in file_entries:
                archive.seek(entry["offset"])
                (record,) = read_records(
                    BytesIO(zlib.decompress(archive.read(entry["length"]), GZIP_WBITS))
                )
                payload, page_id = record.payload, record.fields.get("warc-page-id", "")
                yield entry | {
                    "page_id": (
                        int(page_id) if page_id.removeprefix("-").isdecimal() else None
                    ),
                    "refers_to": record.fields.get("warc-refers-to"),
                    "stated_digest": record.fields.get("warc-payload-digest"),
                    "payload_digest": payload_digest(payload),
                    "payload_bytes": len(payload),
                    "payload": payload if with_payloads else None,
                }


def read_index(manifest: DataFrame) -> DataFrame:
    """Read the sidecar indexes of a `normalise_archives` manifest as one table, to filter records by URL or type."""
    return _map_rows(
        _repartition_one_row_per_task(manifest.select("path", "index")),
        _read_index_entries,
        INDEX_SCHEMA,
    )


def fetch_records(entries: DataFrame, *, range_bytes: int = 64 * 2**20) -> DataFrame:
    """Fetch the records for rows of `read_index`, in the `read_archives` schema, decompressing only those records.

    Entries are partitioned by file and `range_bytes` range, then read in offset order. Duplicate entries produce
    duplicate records, entries with a null path, offset or length are skipped, and other columns are ignored.
    """
    valid_entries = entries.select(*StructType.fromDDL(INDEX_SCHEMA).names).dropna(
        subset=["path", "offset", "length"]
    )
    partitioned = valid_entries.repartition(
        "path", expr(f"offset div {range_bytes}")
    ).sortWithinPartitions("path", "offset")
    return _map_rows(
        partitioned, partial(_fetch_partition_records, True), RECORD_SCHEMA
    )


def read_archives(
    manifest: DataFrame, *, with_payloads: bool = True, records_per_task: int = 20_000
) -> DataFrame:
    """Read one row per record from a `normalise_archives` manifest, seeking to each record's indexed offset.

    `payload_bytes` and the base32 SHA-1 `payload_digest` describe the record's own payload, so a revisit is empty
    until `resolve_revisits` follows its `refers_to`. With `with_payloads=False`, `payload` is null.
    """
    starts = explode(sequence(lit(0), col("records") - 1, lit(records_per_task)))
    splits = manifest.where("records > 0").select(
        "path", "index", starts.alias("first")
    )
    tasks = _repartition_one_row_per_task(
        splits.withColumn("stop", col("first") + records_per_task)
    )
    return _map_rows(
        tasks,
        lambda ranges: _fetch_partition_records(
            with_payloads, _read_index_entries(ranges)
        ),
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size, digest and `original_page_id` from the response it refers to.

    These are null if the response is not in `records`. The `payload` column is dropped.
    """
    records = WorkingTable(records.drop("payload"), "archive-records").rows
    referenced_ids = (
        records.where("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    metadata = F.min(struct("page_id", "payload_bytes", "payload_digest")).alias(
        "original"
    )
    responses = (
        records.where("record_type != 'revisit'").groupBy("record_id").agg(metadata)
    )
    originals = WorkingTable(
        responses.join(referenced_ids, "record_id", "semi"), "revisited-records"
    ).rows
    joined = join_lookup(
        records, col("refers_to"), originals, "original", spread_by=["path", "offset"]
    )
    resolved_columns = {
        name: expr(f"if(record_type = 'revisit', original.{name}, {name})")
        for name in ("payload_bytes", "payload_digest")
    }
    return joined.withColumns(
        {**resolved_columns, "original_page_id": col("original.page_id")}
    ).drop("original")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, make the archives seekable, and read them back to return each page's record metadata."""
    folder = resolve_run_folder(spark, "archives", output_dir)
    manifest = write_archives(
        read_table(spark, data_dir, "pages"), f"{folder}/monolithic"
    )
    records = read_archives(
        normalise_archives(manifest, f"{folder}/seekable"), with_payloads=False
    )
    return resolve_revisits(records).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )
