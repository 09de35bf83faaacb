"""Scheduled job that overwrites the market and reward reports at their fixed output paths."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from perplake.functions.amounts import AMOUNT_TYPE, sum_by_sign
from perplake.operators.joins import union_by_name
from perplake.plans.competitions.leaderboards import competition_leaderboard
from perplake.plans.competitions.quests import quest_eligibility
from perplake.plans.markets.pnl import market_pnl, market_pnl_trend
from perplake.plans.markets.shared_flows import FLOW_JOBS, get_preaggregated_session
from perplake.session import run_concurrently
from perplake.sinks.reports import read_csv
from perplake.workspace import materialize


@dataclass(frozen=True)
class Report:
    """A report definition: `job` writes `file`, plus any side outputs, to `folder` under the destination."""

    job: Callable[[SparkSession, str, str], DataFrame]
    folder: str
    file: str
    subject: str
    profit: str
    is_json: bool = False

    def publish(self, spark: SparkSession, data_dir: str, destination: str) -> None:
        self.job(spark, data_dir, f"{destination}/{self.folder}")

    def control_totals(self, spark: SparkSession, destination: str) -> DataFrame:
        """Read the published report back and return its record count, distinct subject count, gains and losses."""
        uri = f"{destination}/{self.folder}/{self.file}"
        schema = f"{self.subject} string, {self.profit} {AMOUNT_TYPE}"
        records = (
            spark.read.json(uri, schema, mode="FAILFAST")
            if self.is_json
            else read_csv(spark, uri)
        )
        return records.agg(
            lit(self.job.__name__).alias("report"),
            count("*").alias("records"),
            count_distinct(self.subject).alias("subjects"),
            *sum_by_sign(f"CAST({self.profit} AS {AMOUNT_TYPE})", "gains", "losses"),
        )


REPORTS = (
    Report(market_pnl, "markets", "market_pnl", "asset", "net_pnl"),
    Report(market_pnl_trend, "markets", "market_pnl_trend", "asset", "net_pnl"),
    Report(
        competition_leaderboard,
        "competition",
        "leaderboard",
        "account",
        "pnl",
        is_json=True,
    ),
    Report(quest_eligibility, "quest", "quest", "account", "pnl"),
)


def _build_publish_steps(
    spark: SparkSession, data_dir: str, destination: str, reports: Sequence[Report]
) -> dict[str, Callable]:
    return {
        report.job.__name__: partial(report.publish, spark, data_dir, destination)
        for report in reports
    }


def _publish_sharing_flows(
    spark: SparkSession, data_dir: str, destination: str, reports: Sequence[Report]
) -> None:
    session = get_preaggregated_session(spark, data_dir) if len(reports) > 1 else spark
    run_concurrently(
        session, _build_publish_steps(session, data_dir, destination, reports)
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    reports: Sequence[Report] = REPORTS,
) -> DataFrame:
    """Overwrite the market PnL reports, the leaderboard and the reward list, and return their control totals.

    Each report is committed independently once complete. If one fails, its previous version stays in place, the
    others are still published, and the job then fails. Rerun the job to recover.
    """
    destination = output_dir.rstrip("/")
    shared_flow_reports = [report for report in reports if report.job in FLOW_JOBS]
    market_step = partial(
        _publish_sharing_flows, spark, data_dir, destination, shared_flow_reports
    )
    other_steps = _build_publish_steps(
        spark,
        data_dir,
        destination,
        [report for report in reports if report not in shared_flow_reports],
    )
    run_concurrently(spark, {"market reports": market_step, **other_steps})
    # Materialize the totals now, because the next run will overwrite the files they are read from.
    return materialize(
        union_by_name(report.control_totals(spark, destination) for report in reports)
    )
