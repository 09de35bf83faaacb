from collections.abc import Sequence
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import make_edge_case_documents, generate_text, make_documents_df
from tests.llm.test_toxicity import corpus

RNG = Random(13)
ORIGINAL = generate_text(RNG, 80)
OWN_LINE = generate_text(RNG, 30)
ITEM = generate_text(RNG, 25)
INJECTED_DOCUMENTS = {
    700: ORIGINAL,
    701: f"{OWN_LINE}\n{ORIGINAL}",
    702: ORIGINAL,
    703: ORIGINAL.replace(" ", "  "),
    704: f"{generate_text(RNG, 30)} {ITEM}",
}


@pytest.fixture
def corpus_dir(spark, tmp_path):
    def write_corpus(documents: list, items: Sequence[str] = (ITEM,)) -> str:
        tables = {
            "documents": make_documents_df(spark, documents).withColumn(
                "n_chars", length("text").cast("bigint")
            ),
            "labels": make_df(
                spark,
                "doc_id bigint, toxic int",
                [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(0, 600, 2)],
            ),
            "benchmark": make_df(
                spark, "item_id bigint, text string", enumerate(items)
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_expected_documents_from_previous_output(
    spark, corpus_dir, tmp_path
):
    data_dir = corpus_dir(
        [*corpus(), *INJECTED_DOCUMENTS.items(), *make_edge_case_documents()]
    )
    docs_df, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.schema == input_df.schema
        removed_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
    assert removed_ids == {
        "toxicity": list(range(0, 600, 5)),
        "line_dedup": [None, 702, 2**62],
        "simhash_near_dedup": [None, 703, 9_002, 9_003, 9_008, 9_008],
        "benchmark_decontamination": [704],
    }
    assert collect_sorted_rows(docs_df.filter("doc_id = 701"), "text", "n_chars") == [
        (OWN_LINE, len(OWN_LINE))
    ]
    packed_df = (
        pack(spark, docs_df, data_dir)
        .selectExpr("inline(boundaries)")
        .filter("start = 0")
    )
    assert collect_sorted_rows(packed_df, "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )


def test_sequences_contain_clean_text_once_and_exclude_items_split_by_line_dedup(
    spark, corpus_dir, library
):
    question = generate_text(Random(1), 15)
    answer = generate_text(Random(2), 15)
    contaminated_docs = {
        705: f"{generate_text(Random(3), 20)}\n{question}",
        706: f"{question}\n{answer}\n{ORIGINAL}",
    }
    data_dir = corpus_dir(
        [*corpus(), *INJECTED_DOCUMENTS.items(), *contaminated_docs.items()],
        items=[ITEM, f"{question}\n{answer}"],
    )
    token_bytes = b"".join(
        ids
        for _, ids in collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir), "sequence_id", "ids"
        )
    )
    decoded_text = library.decode(np.frombuffer(token_bytes, "<u4").tolist())
    assert [
        decoded_text.count(passage)
        for passage in (ORIGINAL, OWN_LINE, ITEM, question, answer)
    ] == [1, 1, 0, 0, 0]
    assert [doc_id for doc_id, text in corpus() if text not in decoded_text] == list(
        range(0, 600, 5)
    )


def test_empty_corpus_produces_no_sequences(spark, corpus_dir):
    sequences_df = corpus_pipeline.run(spark, corpus_dir([]))
    assert (sequences_df.columns, sequences_df.count()) == (
        ["sequence_id", "n_tokens", "ids", "boundaries"],
        0,
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    calls = []

    def drop_min_doc_id(_, docs_df, data_dir):
        calls.append(min_doc_id := docs_df.agg(F.min("doc_id")).first()[0])
        if len(calls) == 2:
            raise InterruptedError
        return docs_df.filter(col("doc_id") > min_doc_id)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_min_doc_id) for name in "abc"]
    )
    paths = corpus_dir(INJECTED_DOCUMENTS.items()), str(tmp_path / "out")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumably(spark, *paths)
    results = corpus_pipeline.run_resumably(spark, *paths)
    assert {name: df.count() for name, df in results.items()} == {
        "a": 4,
        "b": 3,
        "c": 2,
    }
    assert calls == [700, 701, 701, 702]
