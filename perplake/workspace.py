"""Shared working storage that is accessible to all executors and survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from io import BytesIO
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from perplake.sinks.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="perplake-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on process exit.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(_get_local_temp_dir().name).as_uri()


def resolve_run_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return the output path for a job run: `output_dir` if given, otherwise a unique path in the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{shared_folder(spark)}/{job_name}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so that multiple steps can read it without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Data that does not fit in memory spills to disk."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Call this before planning any task that runs its Python code."""
    package_dir = Path(__file__).parent
    # If the package is not a directory, it came from a spark-submit archive that the executors already have.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    with ZipFile(buffer := BytesIO(), "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    zip_path = SharedPath(spark, f"{resolve_run_folder(spark, package_dir.name)}.zip")
    zip_path.write_bytes([buffer.getvalue()])
    spark.sparkContext.addPyFile(zip_path.uri)
    _contexts_with_package.add(spark.sparkContext)
