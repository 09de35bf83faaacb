"""Weekly margin leaderboards for the full history, computed in a single pass over the margin versions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from perplake.functions.amounts import net, totals
from perplake.functions.periods import week_start
from perplake.operators.joins import resolve_owner
from perplake.operators.ranking import with_dense_rank
from perplake.operators.versions import get_latest_records
from perplake.plans.accounts.margin import MARGIN_MEASURES
from perplake.plans.competitions.scoring import with_profit
from perplake.sources.feeds import ACCOUNT_OWNERS, MARGIN_VERSIONS
from perplake.workspace import materialize


def _compute_weekly_changes(versions: DataFrame) -> DataFrame:
    """Compute the change in each margin measure per week and holder (aliased to `trader`).

    `active` flags holders that have a version in that week. A margin account can change holders, so its closing state
    is added to the closing holder and its opening state is subtracted from the opening holder.
    """
    versions_with_week = versions.withColumn("week_start", week_start("ts"))
    state = struct("block", "account", *MARGIN_MEASURES)
    history_window = Window.partitionBy("id").orderBy("week_start")
    boundary_states = (
        get_latest_records(versions_with_week, ["id", "week_start"], ["block"])
        .withColumn(
            "opening",
            F.max(state).over(
                history_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("opening IS NULL OR opening.block < block")
        .withColumn("closing", state)
        .selectExpr(
            "week_start", "stack(2, true, closing, false, opening) AS (closes, state)"
        )
        .select("week_start", "closes", "state.*")
    )
    activity_flags = versions_with_week.select(
        "week_start", "account", lit(True).alias("active")
    )

    def compute_delta(measure: str) -> Column:
        closing, opening = (
            f"coalesce(sum({measure}) FILTER (WHERE {cond}), 0)"
            for cond in ("closes", "NOT closes")
        )
        return net(closing, less=[opening]).alias(measure)

    return (
        boundary_states.unionByName(activity_flags, allowMissingColumns=True)
        .filter("account IS NOT NULL")
        .groupBy("week_start", col("account").alias("trader"))
        .agg(*map(compute_delta, MARGIN_MEASURES), bool_or("active").alias("active"))
    )


def rank_weekly_returns(versions: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute PnL, return and rank per week and active trader. Opening margin is the sum of prior weekly changes."""
    cumulative_window = Window.partitionBy("trader").orderBy("week_start")
    trader_weeks = (
        resolve_owner(_compute_weekly_changes(versions), owners, "trader")
        .groupBy("week_start", "trader")
        .agg(*totals(*MARGIN_MEASURES), bool_or("active").alias("active"))
        .withColumn("end_margin", F.sum("margin").over(cumulative_window))
        .withColumn("start_margin", net("end_margin", less=["margin"]))
        .withColumnsRenamed({"deposits": "deposited", "withdrawals": "withdrawn"})
    )
    results = materialize(
        with_profit(trader_weeks.filter("active")).select(
            "week_start", "trader", "pnl", "pnl_pct"
        )
    )
    return with_dense_rank(results, ["week_start"], "pnl_pct").select(
        *results.columns, "rank"
    )


def weekly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly PnL, return and rank for traders whose margin changed that week, attributing proxies to owners."""
    versions = MARGIN_VERSIONS.scan(spark, data_dir, "ts", "account", *MARGIN_MEASURES)
    return rank_weekly_returns(versions, ACCOUNT_OWNERS.read(spark, data_dir))
