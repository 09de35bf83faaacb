import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from perplake.llm.__main__ import main
from perplake.llm.corpus import WorkingTable
from perplake.llm.resuming import load_or_compute
from perplake.llm.sharding import document_shards
from tests.builders import collect_sorted_rows


def test_cached_result_is_reused_until_input_changes_and_survives_failed_run(
    spark, tmp_path
):
    source_path = str(tmp_path / "source")
    output_uri = str(tmp_path / "out" / "doubled")
    working_tables = []

    def run(expression: str = "2 * id") -> list[tuple]:
        def job() -> DataFrame:
            working_tables.append(WorkingTable(spark.read.parquet(source_path), "step"))
            return working_tables[-1].rows.selectExpr(f"{expression} AS id")

        return collect_sorted_rows(
            load_or_compute(spark, job, [source_path], output_uri)
        )

    spark.range(2).write.parquet(source_path)
    assert (run(), run(), len(working_tables)) == ([(0,), (2,)], [(0,), (2,)], 1)

    spark.range(5, 6).write.parquet(source_path, mode="append")
    with pytest.raises(PySparkException, match="stopped on purpose"):
        run("if(id = 5, raise_error('stopped on purpose'), id)")
    assert collect_sorted_rows(spark.read.parquet(output_uri)) == [(0,), (2,)]
    assert run() == [(0,), (2,), (10,)]
    assert not any(table._folder.exists() for table in working_tables)


def test_cli_saves_full_job_result(spark, sample_dir, tmp_path):
    main(
        [
            "document_shards",
            "--data-dir",
            sample_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result"))
    ) == collect_sorted_rows(document_shards(spark, sample_dir))


def test_cli_requires_output_dir_for_archives(capsys):
    with pytest.raises(SystemExit):
        main(["archived_pages", "--data-dir", "corpus", "--save", "result"])
    assert "required: --output-dir" in capsys.readouterr().err
