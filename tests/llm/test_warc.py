import gzip
import json
import zlib
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from perplake.crosscheck import get_job_sql
from perplake.llm.warc import (
    archived_pages,
    fetch_records,
    list_archives,
    normalise_archives,
    read_archives,
    read_index,
    resolve_revisits,
    write_archives,
)
from perplake.llm.warc_format import create_file, format_record
from perplake.operators import joins
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_table_equal, run_sql
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, sort_rows

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including a payload that looks like a WARC record and a URL that attempts header injection.
PAGES = [
    (7, "https://example.com/é b", "<p>same</p>"),
    (3, "https://example.com/\r\nWARC-Type: revisit", "<p>same</p>"),
    (3, "https://example.com/tie", "<p>same</p>"),
    (None, "https://example.com/anonymous", "<p>same</p>"),
    (4, None, None),
    *[(5, "https://example.com/empty", "")] * 2,
    (
        -6,
        "https://example.com/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0 \U0001f600",
    ),
    (8, "https://example.com/long", "long " * 600_000),
]
# Synthetic third-party crawler archive with an older WARC version, a folded header and a non-HTTP record.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Target-URI:\r\n  urn:folded\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    *(
        format_record({"WARC-Type": "resource"}, sha1(b"%d" % i).digest() * 9)
        for i in range(40)
    ),
]


def digest(html: str | None) -> str:
    return b32encode(sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("max_lookup_bytes", [-1, joins.MAX_LOOKUP_BYTES])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, monkeypatch, max_lookup_bytes
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", max_lookup_bytes)
    pages_df = make_df(spark, SCHEMA, PAGES).withColumns(
        {name: lit(1) for name in CONFLICTING_COLUMN_NAMES}
    )
    pages_df.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    original_ids = {7: 3, None: 3, 5: 4}
    assert collect_sorted_rows(
        archived_pages(spark, str(tmp_path), str(tmp_path / "with space"))
    ) == sort_rows(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, _, html in PAGES
    )


def test_small_payloads_are_never_revisits_and_files_roll_over(spark, tmp_path):
    pages_df = make_df(spark, SCHEMA, PAGES).coalesce(1)
    manifest_df = write_archives(
        pages_df, str(tmp_path / "whole"), min_revisit_bytes=1, archive_bytes=1_000
    )
    assert manifest_df.count() > 2
    records_df = read_archives(
        normalise_archives(manifest_df, str(tmp_path / "seekable")), records_per_task=2
    )
    assert collect_sorted_rows(records_df, "page_id", "payload") == sort_rows(
        (page_id, b"" if page_id in (7, None) else (html or "").encode())
        for page_id, _, html in PAGES
    )
    resolved_rows = resolve_revisits(records_df).collect()
    assert all(
        row.stated_digest == f"sha1:{row.payload_digest}" for row in resolved_rows
    )
    assert {"about:blank", "https://example.com/%C3%A9%20b"} < {
        row.url for row in resolved_rows
    }


def test_each_record_is_a_gzip_member_at_its_sidecar_index_offset(spark, tmp_path):
    warc_bytes = b"".join(THIRD_PARTY_RECORDS)
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "whole.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (landing_dir / "by record.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (landing_dir / "plain.warc").write_bytes(warc_bytes)
    manifest_df = list_archives(spark, str(landing_dir))
    for _ in range(2):
        normalised_df = normalise_archives(
            manifest_df.union(manifest_df), str(tmp_path / "out")
        )
    assert len(list((tmp_path / "out").iterdir())) == 2 * normalised_df.count() == 6

    for row in normalised_df.collect():
        archive = Path.from_uri(row.path).read_bytes()
        entries = [
            json.loads(line)
            for line in Path.from_uri(row["index"]).read_text().splitlines()
        ]
        members = [archive[entry["offset"] :][: entry["length"]] for entry in entries]
        assert [
            zlib.decompress(member, 31) for member in members
        ] == THIRD_PARTY_RECORDS
        assert (b"".join(members), gzip.decompress(archive)) == (archive, warc_bytes)
        assert (entries[0]["record_type"], entries[0]["url"]) == (
            "warcinfo",
            "urn:folded",
        )


def test_fetch_records_decompresses_only_requested_records(spark, tmp_path):
    manifest_df = write_archives(
        make_df(spark, SCHEMA, PAGES).coalesce(1), str(tmp_path / "whole")
    )
    index_df = read_index(normalise_archives(manifest_df, str(tmp_path / "seekable")))
    selected_df = index_df.filter(col("url").endswith("/nested"))
    assert index_df.count() == len(PAGES)
    # Deliberately corrupt all other gzip members so that reading any of them would fail.
    for entry in index_df.exceptAll(selected_df).collect():
        with Path.from_uri(entry.path).open("r+b") as archive:
            archive.seek(entry.offset)
            archive.write(bytes(entry.length))
    requested_df = (
        selected_df.union(selected_df)
        .union(selected_df.withColumn("offset", lit(None)))
        .withColumn("payload", lit(1))
    )
    assert (
        collect_sorted_rows(fetch_records(requested_df), "page_id", "payload")
        == [(-6, PAGES[-2][2].encode())] * 2
    )
    assert fetch_records(selected_df.limit(0)).collect() == []


def test_truncated_archive_raises_if_strict_else_keeps_complete_records(
    spark, tmp_path
):
    # Deliberately truncate the archive inside the last record.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)[:-50])
    )
    manifest_df = make_df(
        spark, "path string", [(str(tmp_path / "cut.warc.gz"),), (None,)]
    )
    with pytest.raises(ValueError, match="ends inside a record"):
        normalise_archives(manifest_df, str(tmp_path / "out"))
    recovered_df = read_archives(
        normalise_archives(manifest_df, str(tmp_path / "out"), strict=False)
    )
    assert recovered_df.count() == len(THIRD_PARTY_RECORDS) - 1


def test_interrupted_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(InterruptedError), create_file(str(tmp_path / "file")) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.iterdir())


def test_empty_input_produces_no_records(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_sample_pages_match_reference_sql(spark, sample_dir):
    assert_table_equal(
        archived_pages(spark, sample_dir),
        run_sql(get_job_sql(archived_pages), sample_dir),
    )
