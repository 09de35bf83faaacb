import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from queue import Queue

import pytest

from perplake.ingest.entities import FUNDING_TABLE, TRADE_TABLE, TRANSFER_TABLE
from perplake.streaming.ingest import EntityRefresh, run_warehouse_streams
from perplake.streaming.supervision import StreamsFailedError, StreamSupervisor
from tests.builders import make_event, collect_sorted_rows, write_rows

TIMEOUT_SECONDS = 120


class FlakyJob(EntityRefresh):
    """Streaming job that raises a simulated error on the 1-based attempt numbers listed in `failing`."""

    failing: tuple[int, ...] = ()
    attempts = 0
    failed_at = 0.0

    def _absorb(self, raw_df, batch):
        self.attempts += 1
        if self.attempts in self.failing:
            self.failed_at = time.monotonic()
            raise ConnectionError("storage is away")
        super()._absorb(raw_df, batch)


@pytest.fixture
def land(spark, tmp_path):
    def write_feed_file(feed: str, name: str) -> str:
        staging_path = tmp_path / "landed" / f"{feed}.parquet" / ".arriving"
        write_rows(feed, [make_event(name, 1)], staging_path)
        staging_path.rename(staging_path.with_name(f"{name}.parquet"))
        return str(tmp_path / "landed")

    return write_feed_file


@pytest.fixture
def job(spark, tmp_path):
    def make_job(table: str, *failing_attempts: int) -> FlakyJob:
        flaky_job = FlakyJob(
            spark, str(tmp_path / table), str(tmp_path / "warehouse"), table
        )
        flaky_job.failing = failing_attempts
        return flaky_job

    return make_job


def test_failed_stream_is_reported_within_trigger_interval_while_others_keep_running(
    spark, land, job, caplog
):
    jobs = {"trades": job("trades", 1), "transfers": job("transfers")}
    failures = Queue()
    supervisor = StreamSupervisor(spark, jobs, on_failure=failures.put)
    land("trades", "a")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(supervisor.run, land("transfers", "a"), every="3 seconds")
        try:
            failure = failures.get(timeout=TIMEOUT_SECONDS)
            assert time.monotonic() - jobs["trades"].failed_at < 3
            assert (failure.stream, failure.restart_in) == ("trades", None)
            assert "trades failed and is given up" in caplog.text
            land("transfers", "b")
            deadline = time.monotonic() + TIMEOUT_SECONDS
            while jobs["transfers"].result().count() < 2:
                assert time.monotonic() < deadline and not future.done()
        finally:
            supervisor.stop()
    with pytest.raises(StreamsFailedError, match="(?s)trades failed.*storage is away"):
        future.result()
    assert spark.streams.active == []


def test_successful_batch_resets_restart_count(spark, land, job):
    flaky_job, failures = job("trades", 1, 2, 4), []
    land("trades", "a")
    supervisor = StreamSupervisor(
        spark,
        {"trades": flaky_job},
        restarts=2,
        pause_seconds=0.01,
        on_failure=failures.append,
    )
    supervisor.run(land("trades", "b"), max_files_per_batch=1)
    assert [(failure.in_a_row, failure.restart_in) for failure in failures] == [
        (1, 0.01),
        (2, 0.02),
        (1, 0.01),
    ]
    assert collect_sorted_rows(flaky_job.result(), "id") == [("a",), ("b",)]


def test_stream_stops_after_max_restarts_even_if_failure_callback_raises(
    spark, land, job, caplog
):
    jobs = {"trades": job("trades", 1, 2, 3)}
    supervisor = StreamSupervisor(
        spark, jobs, restarts=1, pause_seconds=0, on_failure=lambda failure: 1 / 0
    )
    with pytest.raises(StreamsFailedError) as exc_info:
        supervisor.run(land("trades", "a"))
    assert [failure.in_a_row for failure in exc_info.value.failures] == [2]
    assert "could not be passed on" in caplog.text


def test_corrupt_file_and_missing_feed_do_not_block_other_tables(spark, land, tmp_path):
    data_dir = land("transfers", "a")
    warehouse = str(tmp_path / "warehouse")
    Path(land("trades", "a"), "trades.parquet", "a.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    with pytest.raises(StreamsFailedError) as exc_info:
        run_warehouse_streams(
            spark, data_dir, warehouse, [FUNDING_TABLE, TRADE_TABLE, TRANSFER_TABLE]
        )
    assert [failure.stream for failure in exc_info.value.failures] == [
        "funding_rates",
        "trades",
    ]
    assert collect_sorted_rows(TRANSFER_TABLE.open(spark, warehouse).read(), "id") == [
        ("a",)
    ]
