import logging
import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from perplake.ingest.sync import SyncReport, sync_entity
from perplake.session import build_session
from tests.builders import collect_sorted_rows, write_feeds
from tests.odd_exchange import generate_edge_case_feeds


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone far from UTC to expose jobs that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", {**settings, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("OFF")
    logging.getLogger("perplake").setLevel(logging.INFO)
    yield session
    session.stop()


@pytest.fixture
def unmerged(spark: SparkSession) -> SparkSession:
    """Return a session without partition coalescing or auto-broadcast joins, so small inputs behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def sample(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables, such as {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def feeds(spark: SparkSession, tmp_path) -> Callable[..., str]:
    """Return a factory that writes feed rows to a new data directory, with empty tables for omitted feeds."""
    counter = count()
    return lambda **rows: write_feeds(tmp_path / f"feeds-{next(counter)}", **rows)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def sync(
    spark: SparkSession, feeds: Callable[..., str], warehouse: str
) -> Callable[..., SyncReport]:
    """Return a function that syncs an entity's table from the given raw rows."""

    def run_sync(entity, rows, **options):
        raw_df = entity.source.raw(spark, feeds(**{entity.source.name: rows}))
        return sync_entity(entity, raw_df, warehouse, **options)

    return run_sync


@pytest.fixture
def stored(spark: SparkSession, warehouse: str) -> Callable[..., list[tuple]]:
    return lambda entity, *columns: collect_sorted_rows(
        entity.open(spark, warehouse).read(), *columns
    )
