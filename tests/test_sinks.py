import json
from decimal import Decimal
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from perplake.functions.periods import DAY
from perplake.operators import probing
from perplake.sinks import folding_table, reports, stored_table
from perplake.sinks.files import ManagedFolder
from perplake.sinks.folding_table import AggregatingTable, make_upsert_reducer
from perplake.sinks.reports import publish_json_array, write_csv, write_json_records
from perplake.sinks.stored_table import StoredTable
from tests.builders import (
    make_df,
    read_csv_report,
    read_json_report,
    collect_sorted_rows,
)
from tests.measuring import measured

SCHEMA = "id string, ts bigint, value int"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(
        spark, str(tmp_path / "a table"), SCHEMA, cluster_by="ts"
    )


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, records)


def test_missing_table_reads_as_empty(open_table):
    table = open_table()
    assert (table.read().collect(), table.row_count, table.high_water_mark) == (
        [],
        0,
        None,
    )
    assert table.read().schema.simpleString() == "struct<id:string,ts:bigint,value:int>"


def test_replace_overwrites_table_with_snapshot_isolation(open_table, rows):
    open_table().replace(rows(("a", 9, 1)))
    snapshot_df = open_table().read()
    open_table().replace(rows(("b", 2, 2)))
    assert (collect_sorted_rows(open_table().read()), open_table().high_water_mark) == (
        [("b", 2, 2)],
        2,
    )
    assert collect_sorted_rows(snapshot_df) == [("a", 9, 1)]


def test_failed_write_preserves_existing_rows(open_table, rows):
    open_table().replace(rows(("a", 1, 1)))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        open_table().replace(
            rows(("b", 2, 2)).withColumn("value", raise_error("stopped").cast("int"))
        )
    assert collect_sorted_rows(open_table().read()) == [("a", 1, 1)]


@pytest.mark.parametrize("max_bytes", [0, probing.MAX_BROADCAST_BYTES])
def test_upsert_rewrites_only_matching_files_and_can_update_cluster_column(
    open_table, rows, monkeypatch, max_bytes
):
    monkeypatch.setattr(probing, "MAX_BROADCAST_BYTES", max_bytes)
    table = open_table()
    table.append(rows(("old", 0, 0)))
    cold_files = set(table.read().inputFiles())
    table.append(rows(("a", DAY, 1), ("b", DAY, 2)).coalesce(1))
    table.upsert(rows(("b", 9 * DAY, None), ("c", 9 * DAY, 4)))
    stored_df = open_table().read()
    assert collect_sorted_rows(stored_df) == [
        ("a", DAY, 1),
        ("b", 9 * DAY, None),
        ("c", 9 * DAY, 4),
        ("old", 0, 0),
    ]
    assert cold_files < set(stored_df.inputFiles())
    assert not cold_files & set(table.read(covering=(DAY, None)).inputFiles())


def test_small_file_compaction_keeps_batch_replay_idempotent(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_SMALL_CHANGES", 2)
    stale_table = open_table()
    for batch in (0, 1, 2, 3, 3):
        assert collect_sorted_rows(
            open_table().append_new(rows((str(batch), batch, 0)), batch=batch), "ts"
        ) == [(batch,)]
    stored_df = stale_table.reopened().read()
    assert (collect_sorted_rows(stored_df, "ts"), len(stored_df.inputFiles())) == (
        [(0,), (1,), (2,), (3,)],
        2,
    )
    assert stale_table.row_count == 0


def test_upsert_keeps_latest_record_per_key(open_table, rows):
    open_table().replace(rows(("a", 5, 1), ("b", 5, 1)))
    open_table().upsert(rows(("a", 4, 2), ("b", 6, 2), ("b", 7, 3)), newest_by=["ts"])
    assert collect_sorted_rows(open_table().read()) == [("a", 5, 1), ("b", 7, 3)]


def test_append_new_skips_existing_keys_and_is_idempotent(open_table, rows):
    open_table().append_new(rows(("a", 1, 1), ("b", 1, 2)), batch=0)
    for _ in range(2):
        inserted_df = open_table().append_new(
            rows(("b", 1, 3), ("c", 2, 4), ("c", 2, 4)), batch=1
        )
        assert collect_sorted_rows(inserted_df) == [("c", 2, 4)]
    assert collect_sorted_rows(open_table().read()) == [
        ("a", 1, 1),
        ("b", 1, 2),
        ("c", 2, 4),
    ]
    assert open_table().append_new(rows(), batch=2).isEmpty()


def test_second_concurrent_writer_fails_with_commit_conflict(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.replace(rows(("first", 1, 1)))
    with pytest.raises(Py4JJavaError, match="already exists"):
        second_writer.replace(rows(("second", 1, 1)))
    assert collect_sorted_rows(open_table().read(), "id") == [("first",)]


def test_publish_json_array_sorts_rows_and_preserves_decimal_precision(spark, tmp_path):
    path = tmp_path / "report.json"
    volume = Decimal("12345678901234567890.123456789012345678")
    path.write_text("an earlier report")
    report_df = make_df(
        spark, "ts bigint, volume decimal(38,18)", [(10, None), (9, volume)]
    )
    assert collect_sorted_rows(publish_json_array(report_df, path.as_uri(), "ts")) == [
        (9, volume),
        (10, None),
    ]
    assert json.loads(path.read_text(), parse_float=Decimal) == [
        {"ts": 9, "volume": volume},
        {"ts": 10, "volume": None},
    ]
    assert publish_json_array(report_df.limit(0), str(path), "ts").isEmpty()
    assert json.loads(path.read_text()) == []


def test_publish_json_array_has_no_row_limit(spark, tmp_path):
    count = 1_000_000 + reports.RECORDS_PER_WRITE + 1
    publish_json_array(spark.range(count, 0, -1), str(tmp_path / "report.json"), "id")
    assert [
        record["id"] for record in json.loads((tmp_path / "report.json").read_text())
    ] == list(range(1, count + 1))


def test_failed_publish_raises_and_cleans_up_staging_file(spark, tmp_path):
    (tmp_path / "report.json" / "in the way").mkdir(parents=True)
    with pytest.raises(Py4JJavaError):
        publish_json_array(spark.range(3), str(tmp_path / "report.json"), "id")
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "in the way",
        "report.json",
    ]


def test_csv_and_json_reports_preserve_values(spark, tmp_path):
    report_df = make_df(spark, "code string, fees int", [(' a,"b" ', None)])
    write_csv(report_df, str(tmp_path / "csv"))
    write_json_records(report_df, str(tmp_path / "json"))
    assert read_csv_report(tmp_path / "csv") == [{"code": ' a,"b" ', "fees": ""}]
    assert read_json_report(tmp_path / "json") == [{"code": ' a,"b" ', "fees": None}]


@pytest.mark.parametrize(
    ("write", "read"),
    [(write_csv, read_csv_report), (write_json_records, read_json_report)],
)
def test_report_is_replaced_only_after_successful_write(
    spark, tmp_path, monkeypatch, write, read
):
    def publish(run_expr: str) -> None:
        write(
            spark.range(1).selectExpr(f"string({run_expr}) AS run"),
            str(tmp_path / "report"),
        )

    publish("1")
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        publish("raise_error('stopped')")
    assert read(tmp_path / "report") == [{"run": "1"}]

    def fail_on_staging_move(folder, source, target, original_move=ManagedFolder._move):
        if source.getName().startswith("_draft"):
            raise InterruptedError
        original_move(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ManagedFolder, "_move", fail_on_staging_move)
        publish("2")
    assert read(tmp_path / "report") == [{"run": "1"}]

    publish("3")
    assert read(tmp_path / "report") == [{"run": "3"}]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_superseded", "report"]
    assert [
        read(backup_dir) for backup_dir in (tmp_path / "_superseded").iterdir()
    ] == [[{"run": "1"}]]


def test_aggregating_table_appends_deltas_until_they_outnumber_base_rows(
    spark, tmp_path, rows
):
    table = AggregatingTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["id"],
        make_upsert_reducer(["id"], ["value"]),
        "ts",
    )
    batches = [
        [("a", 9, 1), ("b", 1, 1), ("b", 2, 0)],
        [("a", 3, 2)],
        [("a", 8, 0)],
        [("c", 2, 0)],
    ]
    physical_row_counts = []
    for batch, updates in enumerate(batches):
        for _ in range(2):
            table.add(rows(*updates), batch=batch)
        physical_row_counts.append(sum(file.rows for file in table.version.files))
        if batch == 2:
            assert (collect_sorted_rows(table.read()), table.row_count) == (
                [("a", 3, 2), ("b", 1, 1)],
                2,
            )
            assert (
                collect_sorted_rows(table.read_matching(rows(updates[0]).select("id"))),
                table.high_water_mark,
            ) == (
                [("a", 3, 2)],
                3,
            )
    assert physical_row_counts == [2, 3, 4, 3]

    table.add(rows(("b", 4, 5)))
    table.upsert(rows(("b", 7, 0)))
    assert collect_sorted_rows(table.read()) == [("a", 3, 2), ("b", 7, 0), ("c", 2, 0)]


def test_single_row_upsert_after_micro_batch_reads_and_rewrites_one_bucket(
    spark, tmp_path, rows
):
    table = AggregatingTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["id"],
        make_upsert_reducer(["id"], ["value"]),
        "ts",
    )
    for value, step in enumerate((1, 10)):
        table.add(
            spark.range(0, 32_000, step).selectExpr(
                "string(id) AS id", "id AS ts", f"{value} AS value"
            )
        )
    files_before = set(table.version.files)
    rows_per_bucket = 35_200 / table.version.buckets
    with measured(spark) as metrics:
        table.upsert(rows(("70", 5, -1)))
    assert len({file.bucket for file in files_before ^ set(table.version.files)}) == 1
    assert metrics.rows_written < 1.2 * rows_per_bucket
    # The bucket is scanned three times: to look up the key, to rewrite it, and to list the written files.
    assert metrics.rows_read < 3 * 1.2 * rows_per_bucket
    lookup_df = rows(("70", 0, 0), ("71", 0, 0), ("80", 0, 0), ("absent", 0, 0))
    assert collect_sorted_rows(table.read_matching(lookup_df)) == [
        ("70", 5, -1),
        ("71", 71, 0),
        ("80", 80, 1),
    ]
    assert table.row_count == 32_000


def test_bucketed_table_matches_reference_dict_across_compaction_and_rebucketing(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(folding_table, "BUCKET_ROWS", 4)
    monkeypatch.setattr(stored_table, "MAX_SMALL_CHANGES", 2)
    table = AggregatingTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["id"],
        make_upsert_reducer(["id"], ["value"]),
        "ts",
    )
    rng, expected, initial_buckets = Random(2), {}, table._buckets_wanted()
    for is_upsert, keys_per_bucket in (
        (False, 4),
        (False, 1),
        (True, 0.2),
        (False, 1),
        (True, 0.2),
        (False, 6),
        (True, 1),
    ):
        keys = rng.sample(
            range(10 * initial_buckets), int(keys_per_bucket * initial_buckets)
        )
        updates = [
            (str(key), rng.randrange(10**6), rng.randrange(10**9)) for key in keys
        ]
        (table.upsert if is_upsert else table.add)(rows(*updates))
        expected |= {
            row[0]: row
            for row in updates
            if is_upsert or row[2] > expected.get(row[0], (0, 0, -1))[2]
        }
        assert collect_sorted_rows(table.reopened().read()) == sorted(expected.values())
    assert table.version.buckets > initial_buckets


def test_high_water_mark_is_recomputed_when_max_row_is_superseded(
    spark, tmp_path, rows
):
    table = AggregatingTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["id"],
        make_upsert_reducer(["id"], ["value"]),
        "ts",
    )
    table.add(rows(("a", 9, 0), ("b", 7, 0), ("c", 1, 0)))
    table.add(rows(("a", 3, 1)))
    assert table.high_water_mark == 7
