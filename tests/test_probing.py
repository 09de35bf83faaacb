from random import Random

import pytest

from perplake.functions.periods import DAY
from perplake.operators import probing
from perplake.operators.probing import Probe
from perplake.sinks.stored_table import StoredTable
from tests.builders import make_df, collect_sorted_rows
from tests.measuring import measured

SCHEMA = "id string, ts bigint"


def test_probe_summarizes_batch_as_daily_ranges(spark):
    batch = make_df(
        spark,
        SCHEMA,
        [("a", 5), ("b", 9), ("c", DAY + 1), ("d", 20 * DAY), ("d", 20 * DAY)],
    )
    probe = Probe.of(batch, ["id"], "ts")
    assert probe.stretches == [(5, 9), (DAY + 1, DAY + 1), (20 * DAY, 20 * DAY)]
    file_ranges = [
        (0, 4),
        (0, 5),
        (6, 7),
        (10, DAY),
        (2 * DAY, 19 * DAY),
        (2 * DAY, 21 * DAY),
        (21 * DAY,) * 2,
        (None, None),
    ]
    assert [probe.touches(*bounds) for bounds in file_ranges] == [
        False,
        True,
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    widened_probe = Probe.of(batch, ["id"], "ts", before=1, after=DAY)
    assert widened_probe.stretches == [(4, 2 * DAY + 1), (20 * DAY - 1, 21 * DAY)]


def test_null_timestamp_overlaps_any_range_and_empty_batch_overlaps_none(spark):
    assert Probe.of(
        make_df(spark, SCHEMA, [("a", None), ("b", 1)]), ["id"], "ts"
    ).touches(7, 8)
    assert not Probe.of(make_df(spark, SCHEMA, []), ["id"], "ts").touches(7, 8)


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_CELLS": 3, "MAX_BROADCAST_BYTES": 0}, {"MAX_FILTER_RANGES": 2}]
)
def test_append_new_result_is_independent_of_probe_limits(
    spark, tmp_path, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(probing, name, value)
    rng = Random(1)
    events = [(str(i), rng.randrange(-200 * DAY, 200 * DAY)) for i in range(300)] + [
        ("far", 2**63 - 1)
    ]
    existing = events[100:]
    batch = [*rng.choices(events, k=120), events[-1]]
    table = StoredTable(spark, str(tmp_path), SCHEMA, cluster_by="ts")
    table.append(make_df(spark, SCHEMA, existing).repartitionByRange(8, "ts"))
    assert collect_sorted_rows(
        table.append_new(make_df(spark, SCHEMA, batch))
    ) == sorted(set(batch) - set(existing))


def test_late_arriving_row_scans_only_its_day_without_shuffling_stored_keys(
    unmerged, tmp_path
):
    table = StoredTable(unmerged, str(tmp_path), SCHEMA, cluster_by="ts")
    table.append(
        unmerged.range(0, 21 * DAY, 10, numPartitions=21).selectExpr(
            "string(id) AS id", "id AS ts"
        )
    )
    batch = make_df(unmerged, SCHEMA, [("10", 10), ("late", 11), ("new", 21 * DAY)])
    with measured(unmerged) as metrics:
        appended_df = table.append_new(batch)
    assert collect_sorted_rows(appended_df, "id") == [("late",), ("new",)]
    assert metrics.rows_shuffled < 20
    assert DAY // 10 <= metrics.rows_read < DAY // 10 + 20


def test_large_batch_is_not_broadcast_and_is_deduplicated_before_shuffle(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, cluster_by="ts")
    table.append(spark.range(1_000).selectExpr("string(id) AS id", "id AS ts"))
    batch = spark.range(6_000, numPartitions=2).selectExpr(
        "string(least(id, 1000)) AS id", "least(id, 1000) AS ts"
    )
    with measured(spark) as metrics:
        new_df = table.without_stored(batch)
        assert collect_sorted_rows(new_df) == [("1000", 1_000)]
    assert "Broadcast" not in new_df._jdf.queryExecution().executedPlan().toString()
    assert metrics.rows_shuffled < 2_100
