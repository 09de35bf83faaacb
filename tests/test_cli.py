import json
from datetime import date

import pytest

from perplake.catalog import discover_batch_jobs, discover_stream_jobs
from perplake.cli import build_parser, main
from perplake.streaming.ingest import OrderRefresh
from tests.builders import make_event, collect_sorted_rows, write_rows


def test_every_job_has_help(capsys):
    parser = build_parser()
    for command, jobs in {
        "run": discover_batch_jobs(),
        "stream": discover_stream_jobs(),
    }.items():
        for arguments in ([command], *([command, name] for name in jobs)):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*arguments, "--help"])
        assert all(job.__doc__ for job in jobs.values())
    assert "--start-block" in capsys.readouterr().out


def test_options_are_derived_from_job_parameters():
    arguments = [
        "run",
        "cross_margin_leaderboard",
        "--data-dir",
        "d",
        "--dates",
        "2023-01-01",
        "2023-01-08",
    ]
    options = build_parser().parse_args([*arguments, "--output-dir", "o"])
    assert (options.dates, options.min_volume, options.output_dir) == (
        [date(2023, 1, 1), date(2023, 1, 8)],
        250,
        "o",
    )


@pytest.mark.parametrize(
    ("job", "flag"),
    [("market_pnl", "--output-dir"), ("backfill_trades", "--warehouse")],
)
def test_job_that_writes_output_requires_destination(capsys, job, flag):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["run", job, "--data-dir", "d"])
    assert f"required: {flag}" in capsys.readouterr().err


def test_run_command_saves_job_result(spark, feeds, tmp_path):
    data_dir = feeds(trades=[make_event("a", 0, size=-2, price=3)])
    output_path = str(tmp_path / "saved")
    main(
        [
            "run",
            "trailing_volume",
            "--data-dir",
            data_dir,
            "--days",
            "1",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (date(1970, 1, 1), 6.0, 6.0)
    ]


def test_sql_command_queries_synced_table_and_source_feed(feeds, tmp_path, capsys):
    data_dir = feeds(transfers=[make_event("moved", 0)] * 2)
    warehouse = str(tmp_path / "warehouse")
    main(["sync", "transfers", "--data-dir", data_dir, "--warehouse", warehouse])
    for source_args in (["--warehouse", warehouse], ["--data-dir", data_dir]):
        main(["sql", "SELECT id FROM transfers", *source_args])
        assert capsys.readouterr().out.count("moved") == 1


def test_sync_command_accepts_entity_config_file(feeds, tmp_path, caplog):
    config_path = tmp_path / "ids.json"
    config_path.write_text(
        json.dumps(
            {
                "table": "ids",
                "feed": "trades",
                "columns": ["id"],
                "types": {"id": "string"},
            }
        )
    )
    main(
        [
            "sync",
            str(config_path),
            "--data-dir",
            feeds(trades=[make_event("a", 0)]),
            "--warehouse",
            str(tmp_path),
        ]
    )
    assert "ids: wrote 1 rows" in caplog.text


def test_stream_command_processes_available_files(spark, tmp_path):
    write_rows(
        "futures_orders",
        [make_event("a", 0)],
        tmp_path / "futures_orders.parquet" / "first.parquet",
    )
    main(
        [
            "stream",
            "OrderRefresh",
            "--data-dir",
            str(tmp_path),
            "--folder",
            str(tmp_path / "job"),
        ]
    )
    assert collect_sorted_rows(
        OrderRefresh(spark, str(tmp_path / "job")).result(), "id"
    ) == [("a",)]


def test_follow_command_streams_into_warehouse_table(spark, tmp_path, capsys):
    write_rows(
        "trades",
        [make_event("followed", 0)],
        tmp_path / "trades.parquet" / "first.parquet",
    )
    main(
        [
            "follow",
            "trades",
            "--data-dir",
            str(tmp_path),
            "--warehouse",
            str(tmp_path / "warehouse"),
        ]
    )
    main(["sql", "SELECT id FROM trades", "--warehouse", str(tmp_path / "warehouse")])
    assert capsys.readouterr().out.count("followed") == 1
