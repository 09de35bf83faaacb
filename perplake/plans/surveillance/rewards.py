"""Detect rewards that are likely to be paid to the same person more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from perplake.functions.amounts import totals
from perplake.plans.competitions.quests import (
    QUEST_MIN_VOLUME,
    QUEST_START_BLOCK,
    quest_eligibility,
)
from perplake.plans.surveillance.offsetting import linked_account_clusters


def aggregate_claims_by_cluster(
    eligible_accounts: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return clusters with multiple eligible accounts: cluster size, `claims`, and those accounts' volume and PnL."""
    return (
        eligible_accounts.join(
            clusters.withColumnRenamed("address", "account"), "account"
        )
        .groupBy("cluster_id", "cluster_size")
        .agg(count("*").alias("claims"), *totals("volume", "pnl"))
        .filter("claims > 1")
    )


def repeated_quest_claims(
    spark: SparkSession,
    data_dir: str,
    start_block: int = QUEST_START_BLOCK,
    min_volume: int = QUEST_MIN_VOLUME,
) -> DataFrame:
    """Return the clusters of linked addresses that would claim the quest reward more than once."""
    eligible_accounts = quest_eligibility(
        spark, data_dir, start_block=start_block, min_volume=min_volume
    )
    return aggregate_claims_by_cluster(
        eligible_accounts, linked_account_clusters(spark, data_dir)
    )
