"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from perplake.operators.joins import broadcast_if_small
from perplake.operators.versions import snapshots_at
from perplake.plans.accounts.adhoc import query_feeds
from perplake.plans.activity.fees import top_traders_per_market
from perplake.plans.markets.prices import price_candles
from perplake.plans.orders.markouts import trade_markouts
from perplake.plans.positions.funding import position_funding_accrual
from perplake.plans.positions.snapshots import (
    mark_open_positions,
    open_positions_at_block,
)
from perplake.plans.quality.feeds import market_key_directory
from perplake.plans.quality.pages import page_audit
from perplake.plans.quality.reconciliation import position_continuity_audit
from perplake.plans.risk.cascades import liquidation_cascades
from perplake.plans.surveillance.offsetting import offsetting_trade_pairs
from perplake.sources.feeds import MARGIN_VERSIONS, ORDERS
from perplake.sources.pages import BALANCES, read_records
from tests.builders import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of_job(spark, plan_of, monkeypatch):
    """Return a function that runs a job and captures the physical plans of its result and every checkpoint."""
    df_class, plans = type(spark.range(0)), []

    def explain_and_checkpoint(
        df: DataFrame, checkpoint=df_class.checkpoint
    ) -> DataFrame:
        plans.append(plan_of(df))
        return checkpoint(df)

    def capture_plans(job, data_dir: str) -> str:
        plans.append(plan_of(job(spark, data_dir)))
        return "".join(plans)

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    return capture_plans


def count_column_scans(plans: str, column: str) -> int:
    return len(re.findall(rf"ReadSchema: .*\b{column}:", plans))


@pytest.mark.parametrize(
    ("job", "column", "feeds_with_it"),
    [
        (offsetting_trade_pairs, "size", 1),
        (position_funding_accrual, "position_id", 1),
        (position_continuity_audit, "position_id", 1),
        (liquidation_cascades, "order_type", 1),
        (trade_markouts, "price", 1),
        (market_key_directory, "market_key", 3),
    ],
)
def test_trades_are_scanned_once(sample_dir, plans_of_job, job, column, feeds_with_it):
    assert count_column_scans(plans_of_job(job, sample_dir), column) == feeds_with_it


def test_mark_open_positions_scans_once_without_collecting_blocks(
    spark, feeds, plans_of_job, monkeypatch
):
    df_class = type(spark.range(0))
    collected_rows = []

    def collect_spy(df: DataFrame, collect=df_class.collect) -> list:
        collected_rows.extend(rows := collect(df))
        return rows

    position_fields = {"account": "a", "abstract_account": "a", "market": "m"}
    versions = [
        {"id": "p", "block": block, "is_open": block < 500**2, **position_fields}
        for block in (2, 9, 500**2)
    ]
    data_dir = feeds(
        position_versions=versions,
        position_details=[{"block": step**2} for step in range(1_000)],
    )
    monkeypatch.setattr(df_class, "collect", collect_spy)
    assert (
        count_column_scans(plans_of_job(mark_open_positions, data_dir), "is_open") == 1
    )
    assert len(collected_rows) <= 3
    assert collect_sorted_rows(mark_open_positions(spark, data_dir), "block") == [
        (step**2,) for step in range(2, 500)
    ]


def test_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of, plans_of_job
):
    assert "EqualTo(order_type,Liquidation)" in plans_of_job(
        liquidation_cascades, sample_dir
    )
    assert "LessThanOrEqual(block,7)" in plan_of(
        open_positions_at_block(spark, sample_dir, block=7)
    )
    assert "EqualTo(entity,balances)" in plan_of(
        read_records(spark, sample_dir, BALANCES)
    )
    query_df = query_feeds(spark, sample_dir, "SELECT sum(margin) FROM positions")
    assert re.findall(r"ReadSchema: (.*)", plan_of(query_df)) == [
        "struct<id:string,block:bigint,margin:string>"
    ]


def test_values_are_decoded_and_pages_parsed_only_once(spark, sample_dir, plan_of):
    candles_plan = plan_of(price_candles(spark, sample_dir))
    assert (candles_plan.count("unhex("), candles_plan.count("RLIKE(")) == (1, 2)
    assert (
        plan_of(read_records(spark, sample_dir, BALANCES).filter("amount > 0")).count(
            "from_json("
        )
        == 1
    )
    assert plan_of(page_audit(spark, sample_dir)).count("from_json(") == 1


def test_deduplication_and_top_n_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    dfs = [
        ORDERS.read(spark, sample_dir, "status").filter(col("status") == "Filled"),
        snapshots_at(MARGIN_VERSIONS.scan(spark, sample_dir, "margin"), [1, 2]),
        read_records(spark, sample_dir, BALANCES),
        query_feeds(spark, sample_dir, "SELECT * FROM trades"),
        top_traders_per_market(spark, sample_dir),
    ]
    for df in dfs:
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(df))


def test_broadcast_if_small_respects_size_limit(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(1_000)
    keys_df = session.range(10)
    assert "BroadcastHashJoin" in plan_of(
        df.join(broadcast_if_small(keys_df), "id", "left_semi")
    )
    assert "BroadcastHashJoin" not in plan_of(
        df.join(broadcast_if_small(keys_df, max_bytes=100), "id", "left_semi")
    )
