import inspect
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from perplake.catalog import discover_batch_jobs
from perplake.functions.periods import DAY
from perplake.ingest.entities import TRADE_TABLE
from perplake.ingest.warehouse import refresh_warehouse, create_reporting_session
from perplake.plans.markets import shared_flows
from perplake.plans.publishing import REPORTS, publish_reports
from perplake.workspace import materialize
from tests.builders import encode_row, make_event, read_csv_report, collect_sorted_rows
from tests.measuring import measured

WRITING_JOBS = [
    name
    for name, job in discover_batch_jobs().items()
    if "output_dir" in inspect.signature(job).parameters
]


def published(folder: Path) -> Counter:
    """Return the line count of each current report under a folder, keyed by report directory."""
    line_counts = Counter()
    for file in folder.rglob("*"):
        if file.suffix in (".csv", ".json") and not {"_superseded", "versions"} & set(
            file.parts
        ):
            line_counts[file.parent] += len(file.read_text().splitlines())
    return line_counts


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_job_rerun_into_same_output_dir_is_idempotent(
    spark, odd_dir, warehouse, tmp_path, name
):
    job = discover_batch_jobs()[name]
    job_kwargs = {"output_dir": str(tmp_path)}
    if "warehouse" in inspect.signature(job).parameters:
        job_kwargs["warehouse"] = warehouse
        refresh_warehouse(spark, odd_dir, warehouse)
    first_run_counts = job(spark, odd_dir, **job_kwargs).count(), published(tmp_path)
    assert (
        job(spark, odd_dir, **job_kwargs).count(),
        published(tmp_path),
    ) == first_run_counts


def test_failed_report_raises_and_keeps_previous_version_without_blocking_other_reports(
    spark, feeds, tmp_path
):
    def write_feeds_with_debt(debt: int) -> str:
        markets = [
            encode_row(asset="ETH", market_debt=debt),
            encode_row(asset="BTC", market_debt=0),
        ]
        flows = [
            make_event(asset, 0, asset=asset, size=4, fees_paid=1)
            for asset in ("ETH", "BTC")
        ]
        headers = [
            {"block": block, "ts": 1, "markets": markets}
            for block in (72_000_000, 72_025_000)
        ]
        return feeds(chain_blocks=headers, trades=flows, transfers=flows)

    def failing_job(*_):
        raise InterruptedError

    output_dir, (pnl_report, trend_report) = str(tmp_path / "site"), REPORTS[:2]
    totals_df = publish_reports(
        spark, write_feeds_with_debt(debt=7), output_dir, [pnl_report, trend_report]
    )
    with pytest.raises(InterruptedError):
        publish_reports(
            spark,
            write_feeds_with_debt(debt=8),
            output_dir,
            [pnl_report, replace(trend_report, job=failing_job)],
        )
    assert collect_sorted_rows(totals_df) == [
        ("market_pnl", 2, 2, 2, 5),
        ("market_pnl_trend", 2, 2, 2, 5),
    ]
    assert [
        collect_sorted_rows(report.control_totals(spark, output_dir), "gains")
        for report in (pnl_report, trend_report)
    ] == [[(3,)], [(2,)]]

    assert collect_sorted_rows(
        publish_reports(
            spark, write_feeds_with_debt(debt=8), output_dir, [pnl_report, trend_report]
        ),
        "gains",
    ) == [(3,), (3,)]
    assert len(read_csv_report(Path(output_dir, "markets", "market_pnl_trend"))) == 2


def write_single_market_feeds(
    feeds,
    transfers: list[dict],
    trades: list[dict],
    sampled: tuple[int | None, ...] = (9,),
) -> str:
    markets = [encode_row(asset="ETH", market_debt=0)]
    headers = [
        {"block": 72_000_000 + 25_000 * i, "ts": ts, "markets": markets}
        for i, ts in enumerate([*sampled, 0])
    ]
    return feeds(chain_blocks=headers, transfers=transfers, trades=trades)


def make_flow_event(event_id: str | None, ts: int = 0, **overrides) -> dict:
    return make_event(
        event_id, ts, **{"asset": "ETH", "size": 4, "fees_paid": 1, **overrides}
    )


def test_market_reports_scan_events_once_and_preserve_session_config(
    spark, feeds, tmp_path
):
    flows = [make_flow_event(str(i)) for i in range(1_000)] * 2
    data_dir = write_single_market_feeds(feeds, flows, flows)
    original_conf = spark.conf.getAll
    with measured(spark) as metrics:
        totals_df = publish_reports(
            spark, data_dir, str(tmp_path / "site"), REPORTS[:2]
        )
    assert collect_sorted_rows(totals_df, "losses") == [(5_000,), (5_000,)]
    assert metrics.rows_read < 2.2 * len(flows)
    assert spark.conf.getAll == original_conf


def test_conflict_detection_does_not_rescan_materialized_aggregates(
    spark, feeds, monkeypatch
):
    def materialize_and_fail_on_read(aggregates_df):
        return materialize(aggregates_df).filter("raise_error('read back') IS NULL")

    monkeypatch.setattr(shared_flows, "materialize", materialize_and_fail_on_read)
    assert (
        shared_flows.get_preaggregated_session(
            spark,
            write_single_market_feeds(
                feeds, [make_flow_event("a")], [make_flow_event("b")]
            ),
        )
        is not spark
    )


@pytest.mark.parametrize(
    "flows",
    [[], [make_flow_event("a", asset=None), make_flow_event("a", 1, asset=None)]],
)
def test_publishes_reports_when_feeds_have_no_market_events(
    spark, feeds, tmp_path, flows
):
    totals_df = publish_reports(
        spark,
        write_single_market_feeds(feeds, flows, flows),
        str(tmp_path / "site"),
        REPORTS[:2],
    )
    assert collect_sorted_rows(totals_df, "report", "records", "losses") == [
        ("market_pnl", 0, 0),
        ("market_pnl_trend", 1, 0),
    ]


@pytest.mark.parametrize(
    "disputed",
    [
        [],
        [make_flow_event("a", 1), make_flow_event(None, 1)],
        [make_flow_event("b", 1)],
    ],
)
def test_combined_run_matches_standalone_reports_for_edge_case_events(
    spark, feeds, tmp_path, disputed
):
    edge_case_events = [
        make_flow_event("a"),
        make_flow_event(None),
        make_flow_event("", asset=None),
        make_flow_event("bad", size="?", fees_paid=None),
        make_flow_event("b") | {"ts": None},
    ]
    timestamps = (
        -DAY,
        -1,
        8,
        9,
        10,
        20,
        21,
        DAY - 1,
        DAY,
        DAY + 1,
        2 * DAY,
        3 * DAY + 5,
        3 * DAY + 6,
        9 * DAY,
    )
    flows = [
        *edge_case_events,
        make_flow_event("a", size=7),
        *(
            make_flow_event(str(ts), ts, size=2**i, fees_paid=3**i)
            for i, ts in enumerate(timestamps)
        ),
    ] * 2
    data_dir = write_single_market_feeds(
        feeds, flows + disputed, flows, sampled=(20, 9, 9, None, DAY, 3 * DAY + 5)
    )
    publish_reports(spark, data_dir, str(tmp_path / "together"), REPORTS[:2])
    for report in REPORTS[:2]:
        report.publish(spark, data_dir, str(tmp_path / "alone"))
        combined_rows, standalone_rows = (
            read_csv_report(tmp_path / run_dir / "markets" / report.file)
            for run_dir in ("together", "alone")
        )
        assert combined_rows == standalone_rows != []


def test_market_reports_read_warehouse_tables_in_reporting_session(
    spark, feeds, sync, warehouse, tmp_path
):
    sync(TRADE_TABLE, [make_flow_event("stored", fees_paid=2)], backfill=True)
    data_dir = write_single_market_feeds(
        feeds, [make_flow_event("a")], [make_flow_event("landed")]
    )
    totals_df = publish_reports(
        create_reporting_session(spark, warehouse),
        data_dir,
        str(tmp_path / "site"),
        REPORTS[:2],
    )
    assert collect_sorted_rows(totals_df, "losses") == [(6,), (6,)]


def test_missing_event_feeds_do_not_block_other_reports(spark, tmp_path):
    job_calls = []
    other_report = replace(REPORTS[3], job=lambda *_: job_calls.append(True))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        publish_reports(
            spark,
            str(tmp_path / "nothing"),
            str(tmp_path / "site"),
            [*REPORTS[:2], other_report],
        )
    assert job_calls
