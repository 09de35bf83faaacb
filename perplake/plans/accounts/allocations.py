"""Overlap between the recipients of a token distribution and the purchasers of a pool."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from perplake.functions.amounts import net, total, totals
from perplake.functions.decoding import normalize_address
from perplake.operators.joins import union_by_name
from perplake.sources.lists import STAKER_ALLOCATIONS, TRADER_ALLOCATIONS, read_list
from perplake.sources.pages import POOL_PURCHASES, read_records
from perplake.workspace import materialize

logger = logging.getLogger(__name__)

TOKEN_SALE_POOL = "0x07af2d5b73ff8464482f5ff82d737633e73ab8cc"
TOKEN_COLUMNS = ("staker_tokens", "trader_tokens")
SEGMENTS = {"purchaser": "purchased", "other": "NOT purchased", "all": "true"}


def merge_allocations(stakers_df: DataFrame, traders_df: DataFrame) -> DataFrame:
    """Sum both lists by normalised `address`, counting `lines` and `bad_values`. Missing addresses group under null."""
    sources = zip((stakers_df, traders_df), TOKEN_COLUMNS, strict=True)
    allocations_df = union_by_name(
        df.withColumnRenamed("tokens", name) for df, name in sources
    )
    return allocations_df.groupBy(
        nullif(normalize_address("address"), lit("")).alias("address")
    ).agg(*totals(*TOKEN_COLUMNS, "bad_values"), count("*").alias("lines"))


def segment_recipients(
    recipients_df: DataFrame, purchases_df: DataFrame, pool: str
) -> DataFrame:
    """Count addresses and sum tokens for the pool's purchasers, the other recipients, and all recipients.

    A single aggregation computes all three segments, so an empty segment still gets a row.
    """
    purchasers_df = (
        purchases_df.filter(normalize_address("pool") == pool.strip().lower())
        .select(
            normalize_address("purchaser").alias("address"),
            lit(True).alias("purchased"),
        )
        .distinct()
    )
    flagged_df = (
        recipients_df.filter("address IS NOT NULL")
        .join(purchasers_df, "address", "left")
        .fillna(False, ["purchased"])
    )
    segment_aggs = [
        struct(
            lit(name).alias("segment"),
            count_if(expr(predicate)).alias("addresses"),
            *(
                total(when(expr(predicate), col(column))).alias(column)
                for column in TOKEN_COLUMNS
            ),
        )
        for name, predicate in SEGMENTS.items()
    ]
    segments_df = flagged_df.agg(array(*segment_aggs).alias("segments")).select(
        inline("segments")
    )
    return segments_df.withColumn("tokens", net(*TOKEN_COLUMNS))


def allocation_overlap(
    spark: SparkSession,
    data_dir: str,
    pool: str = TOKEN_SALE_POOL,
    stakers_csv: str | None = None,
    traders_csv: str | None = None,
) -> DataFrame:
    """Count the token recipients that did and did not buy from `pool`, and sum each group's allocation.

    Allocations are read from the landed lists, unless `stakers_csv` or `traders_csv` overrides them.
    """
    stakers_df = read_list(spark, data_dir, STAKER_ALLOCATIONS, stakers_csv)
    recipients_df = materialize(
        merge_allocations(
            stakers_df, read_list(spark, data_dir, TRADER_ALLOCATIONS, traders_csv)
        )
    )
    dropped_count, invalid_count = recipients_df.agg(
        total(expr("if(address IS NULL, lines, 0)")), total("bad_values")
    ).first()
    level = logging.WARNING if dropped_count or invalid_count else logging.INFO
    logger.log(
        level,
        "allocations: dropped %d lines without an address, met %d bad amounts",
        dropped_count,
        invalid_count,
    )
    return segment_recipients(
        recipients_df, read_records(spark, data_dir, POOL_PURCHASES), pool
    )
