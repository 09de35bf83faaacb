"""Leaderboards that rank traders by their return over a period."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from perplake.functions.amounts import sum_by_sign, totals
from perplake.functions.periods import start_of_day_ts
from perplake.ingest.calendar import get_block_ranges, get_block_range
from perplake.operators.joins import resolve_owner_or_drop, union_by_name
from perplake.operators.versions import snapshot_diff
from perplake.plans.accounts.margin import MARGIN_MEASURES, margin_snapshots
from perplake.plans.competitions import scoring
from perplake.plans.positions.snapshots import MARK_COLUMNS
from perplake.sources.feeds import ACCOUNT_OWNERS, CHAIN_BLOCKS
from perplake.sources.pages import ACCOUNT_TRANSFERS, FREE_MARGINS, read_records
from perplake.workspace import materialize, resolve_run_folder

# Parameters of past competitions. Each consecutive pair of cross-margin dates defines one competition.
MARGIN_BOARD_BLOCKS = (7_289_191, 11_236_395)
COMPETITION_DATES = (date(2022, 8, 16), date(2022, 8, 23))
CROSS_MARGIN_DATES = (date(2022, 11, 9), date(2022, 11, 16), date(2022, 11, 23))
CROSS_MARGIN_MIN_VOLUME = 250


def margin_leaderboard(
    spark: SparkSession,
    data_dir: str,
    start_block: int = MARGIN_BOARD_BLOCKS[0],
    end_block: int = MARGIN_BOARD_BLOCKS[1],
) -> DataFrame:
    """Compute margin-only PnL and return for accounts present at both blocks, sorted by descending return."""
    blocks = (start_block, end_block)
    periods = snapshot_diff(
        scoring.read_margins_at(spark, data_dir, blocks),
        {1: blocks},
        "account",
        MARGIN_MEASURES,
    )
    results = scoring.with_profit(scoring.with_margin_flows(periods.filter("in_both")))
    return results.select("account", "pnl", "pnl_pct").orderBy(
        desc("pnl_pct"), "account"
    )


def competition_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = COMPETITION_DATES[0],
    end: date = COMPETITION_DATES[1],
) -> DataFrame:
    """Rank accounts that traded between midnight on `start` and midnight on `end` by return, within volume tiers.

    Returns include open positions. The ranking is also written to `leaderboard` as JSON records.
    """
    folder = resolve_run_folder(spark, "competition", output_dir)
    blocks = get_block_range(CHAIN_BLOCKS.raw(spark, data_dir), start, end)
    results = scoring.read_marked_results(spark, data_dir, blocks, folder)
    leaderboard = materialize(scoring.rank_in_tiers(results.filter("trades > 0")))
    scoring.write_leaderboard(leaderboard, f"{folder}/leaderboard")
    return leaderboard


def aggregate_proxy_flows(
    transfers: DataFrame,
    owners: DataFrame,
    date_ranges: Mapping[int, tuple[date, date]],
) -> DataFrame:
    """Sum proxy transfers into `deposited` and `withdrawn` per owner and `period`. Both midnight bounds are inclusive."""
    bounds = ", ".join(
        f"{period_id}, {start_of_day_ts(start)}L, {start_of_day_ts(end)}L"
        for period_id, (start, end) in date_ranges.items()
    )
    proxy_flows = (
        transfers.selectExpr(
            "*", f"stack({len(date_ranges)}, {bounds}) AS (period, from_ts, through_ts)"
        )
        .filter("ts BETWEEN from_ts AND through_ts")
        .groupBy("period", col("abstract_account").alias("account"))
        .agg(*sum_by_sign("size", "deposited", "withdrawn"))
    )
    return (
        resolve_owner_or_drop(proxy_flows, owners)
        .groupBy("period", "account")
        .agg(*totals("deposited", "withdrawn"))
    )


def cross_margin_results(
    standings: DataFrame,
    holdings: DataFrame,
    flows: DataFrame,
    periods: Mapping[int, tuple[int, int]],
) -> DataFrame:
    """Compute each owner's results per period from `standings`, other start and end `holdings`, and proxy `flows`.

    Funds moved between a proxy and a market still belong to the owner, so equity includes the proxies' free margin,
    and only transfers into and out of proxies count as deposits and withdrawals.
    """
    equity_cols = ("margin", "free_margin", *MARK_COLUMNS)
    changes = snapshot_diff(
        union_by_name([standings, holdings]),
        periods,
        "account",
        (*scoring.COUNTER_COLUMNS, *equity_cols),
    )
    with_flows = scoring.with_activity(changes).join(
        flows, ["period", "account"], "left"
    )
    zero_filled = with_flows.withColumns(
        {name: coalesce(name, lit(0)) for name in ("deposited", "withdrawn")}
    )
    return scoring.with_profit(zero_filled, equity_cols).withColumn(
        "volume", col("cross_margin_volume")
    )


def cross_margin_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = CROSS_MARGIN_DATES,
    min_volume: int = CROSS_MARGIN_MIN_VOLUME,
) -> DataFrame:
    """Rank owners by return across all their proxies, with one competition per consecutive pair of `dates`.

    All competitions share one pass over the feeds. Each is also written to `competition_<number>` as JSON records.
    """
    if len(dates) < 2:
        raise ValueError("a competition needs a start date and an end date")
    folder = resolve_run_folder(spark, "cross-margin", output_dir)
    date_ranges = dict(enumerate(pairwise(dates), start=1))
    chain_blocks = CHAIN_BLOCKS.raw(spark, data_dir)
    periods = dict(
        zip(
            date_ranges,
            get_block_ranges(chain_blocks, list(date_ranges.values())),
            strict=True,
        )
    )
    blocks = sorted({block for period in periods.values() for block in period})

    owners = ACCOUNT_OWNERS.read(spark, data_dir)
    margins = resolve_owner_or_drop(margin_snapshots(spark, data_dir, blocks), owners)
    marks = scoring.read_marks_at(
        spark,
        data_dir,
        blocks,
        folder,
        holder="abstract_account",
        account_type="cross_margin",
    )
    free_margins = (
        read_records(spark, data_dir, FREE_MARGINS)
        .filter(col("block").isin(*blocks))
        .selectExpr(
            "block AS snapshot_block", "abstract_account AS account", "free_margin"
        )
    )
    results = cross_margin_results(
        scoring.build_standings(
            scoring.read_stats_at(spark, data_dir, blocks), margins
        ),
        resolve_owner_or_drop(union_by_name([marks, free_margins]), owners),
        aggregate_proxy_flows(
            read_records(spark, data_dir, ACCOUNT_TRANSFERS), owners, date_ranges
        ),
        periods,
    )
    eligible = results.filter(col("volume") >= min_volume).withColumnRenamed(
        "period", "competition"
    )
    leaderboards = materialize(scoring.rank_in_tiers(eligible, "competition"))

    for competition_id in date_ranges:
        leaderboard = leaderboards.filter(col("competition") == competition_id).drop(
            "competition"
        )
        scoring.write_leaderboard(leaderboard, f"{folder}/competition_{competition_id}")
    return leaderboards
