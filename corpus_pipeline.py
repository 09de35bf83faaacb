"""Pipeline that turns a raw corpus into packed training sequences.

The stages filter toxic documents, remove duplicate blocks of lines, keep one document per near-duplicate cluster, drop
documents that contain a benchmark item, and tokenize and pack the rest. Each stage is written as Parquet and read back
by the next, so losing an executor costs one task and no stage is recomputed.

A duplicate block is kept only in the first document that contains it. If a later stage drops that document, the block
is lost too.

Every stage except the last preserves its input columns. Null, empty and duplicate rows are handled as described in
`perplake.llm`, and empty input produces empty output.
"""

import logging
from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from perplake.llm.corpus import read_table, materialize_job
from perplake.llm.decontamination import remove_contaminated
from perplake.llm.line_dedup import delete_lines, find_duplicate_lines
from perplake.llm.packing import assemble_sequences, pack_documents
from perplake.llm.resuming import load_or_compute
from perplake.llm.simhash import keep_first_per_cluster, cluster_near_duplicates
from perplake.llm.toxicity import confirmed_toxic, fit_on_labels, remove_toxic
from perplake.operators.joins import unique_column_name
from perplake.session import build_session


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier, along with the confirmed toxic ones it was trained on."""
    labels = read_table(spark, sf_dir, "labels")
    return remove_toxic(docs, fit_on_labels(docs, labels), confirmed_toxic(labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line blocks. Modified documents get `n_chars` recomputed, and are dropped if left blank."""
    removed_col = unique_column_name(docs, "removed")
    deduped_df = delete_lines(docs, find_duplicate_lines(docs), record_as=removed_col)
    is_unchanged = size(removed_col) == 0
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("n_chars")).otherwise(
            length("text").cast(docs.schema["n_chars"].dataType)
        )
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(is_unchanged | col("text").rlike(r"\S")).drop(removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Texts with no words form a single cluster."""
    return keep_first_per_cluster(docs, cluster_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and document boundaries."""
    return assemble_sequences(pack_documents(docs))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`, which must also contain `labels` and `benchmark`."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = None
    for name, stage in STAGES:
        materialized = materialize_job(
            partial(stage, spark, docs, sf_dir), name, replaces=materialized
        )
        docs = materialized.rows
    return docs


def run_resumably(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but persist each stage's output under its name in `output_dir` and return all outputs.

    A stage is skipped if its inputs have not changed since its output was written. An interrupted run therefore
    resumes from the unfinished stage, and the rows each stage removed can be inspected afterwards.
    """
    input_uri, *side_input_uris = (
        f"{data_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    )
    docs = read_table(spark, data_dir, "documents")
    results = {}
    for name, stage in STAGES:
        uri = f"{output_dir}/{name}"
        results[name] = docs = load_or_compute(
            spark,
            partial(stage, spark, docs, data_dir),
            [input_uri, *side_input_uris],
            uri,
        )
        input_uri = uri
    return results


def main() -> None:
    parser = ArgumentParser(
        description="Turn a raw corpus into packed training sequences, or resume doing so."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir",
        help="the folder for each stage's result; the sequences go to its `packing`",
    )
    options = parser.parse_args()
    logging.basicConfig()
    logging.getLogger("perplake").setLevel(logging.INFO)
    for name, df in run_resumably(
        build_session(), options.data_dir, options.output_dir
    ).items():
        print(f"{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
