"""Persist job results across runs so that an interrupted pipeline can resume where it stopped."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from perplake.llm.corpus import result_of
from perplake.sinks.files import SharedPath
from perplake.sinks.reports import publish_folder

logger = logging.getLogger(__name__)

FINGERPRINT_FILE = "_inputs"


def _fingerprint_inputs(spark: SparkSession, inputs: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of the input files without reading their contents."""
    files = spark.read.load(list(inputs), "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "concat_ws(' ', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def load_or_compute(
    spark: SparkSession, job: Callable[[], DataFrame], inputs: Sequence[str], uri: str
) -> DataFrame:
    """Load the result of `job` from Parquet at `uri`, computing it first if it is missing or `inputs` have changed.

    `uri` never holds a partial result, and a replaced result is archived in the sibling `_superseded` folder. Changes
    to the job itself are not detected; use a new `uri` when the job changes.
    """
    fingerprint = _fingerprint_inputs(spark, inputs)
    fingerprint_path = SharedPath(spark, f"{uri}/{FINGERPRINT_FILE}")

    def write(staging_uri: str) -> None:
        with result_of(job) as df:
            df.write.parquet(staging_uri, mode="append")
        SharedPath(spark, f"{staging_uri}/{FINGERPRINT_FILE}").write_text(fingerprint)

    if fingerprint_path.exists() and fingerprint_path.read_text() == fingerprint:
        logger.info("%s is up to date", uri)
    else:
        publish_folder(spark, uri, write)
    return spark.read.parquet(uri)
