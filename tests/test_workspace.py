from types import SimpleNamespace

import pytest

from perplake.session import run_concurrently
from perplake.workspace import SHARED_FOLDER_SETTING, resolve_run_folder, shared_folder


def make_fake_session(master: str, **settings: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_each_run_gets_unique_folder_under_shared_folder():
    cluster_session = make_fake_session(
        "yarn", **{SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    first_folder = resolve_run_folder(cluster_session, "job")
    second_folder = resolve_run_folder(cluster_session, "job")
    assert first_folder != second_folder
    assert first_folder.startswith("hdfs:///shared/job-")
    assert (
        resolve_run_folder(cluster_session, "job", "hdfs:///chosen/")
        == "hdfs:///chosen"
    )


def test_shared_folder_setting_is_required_outside_local_mode():
    assert shared_folder(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_fake_session("yarn"))


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "fails": lambda: 1 / 0,
                "counts": lambda: results.append(spark.range(3).count()),
            },
        )
    assert results == [3]
