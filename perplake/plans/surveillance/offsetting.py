"""Detect wash trading: accounts that take opposite sides of the same trade to inflate volume without market risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, greatest, least

from perplake.functions.amounts import negate_amount
from perplake.operators.components import symmetrize_edges, connected_components
from perplake.operators.joins import band_join, band_semi_join
from perplake.sources.feeds import ACCOUNT_OWNERS, TRADES
from perplake.workspace import materialize

OFFSET_WINDOW_SECONDS = 60
TRADE_COLUMNS = ("account", "asset", "ts", "size")


def _count_lots(trades: DataFrame) -> DataFrame:
    return materialize(
        trades.dropna(subset=TRADE_COLUMNS)
        .groupBy(*TRADE_COLUMNS)
        .agg(count("*").alias("lots"))
    )


def find_mirrored_lots(
    trades: DataFrame, within_seconds: int = OFFSET_WINDOW_SECONDS
) -> DataFrame:
    """Return the trades that another account offsets, without identifying the counterparty.

    An account's identical trades in the same second are aggregated into one row, with their count in `lots`.
    """
    lots = _count_lots(trades).filter("size != 0")
    return band_semi_join(
        lots,
        lots.withColumn("size", negate_amount("size")),
        ["asset", "size"],
        within_seconds,
        "account",
    )


def match_offsetting_lots(
    trades: DataFrame, within_seconds: int = OFFSET_WINDOW_SECONDS
) -> DataFrame:
    """Join each account's `buys` to other accounts' `sells` of the same asset and size, at most `within_seconds` apart.

    An account's identical trades in the same second are pre-aggregated into a count. The join only generates pairs of
    buys and sells that offset each other.
    """
    lots = _count_lots(trades)
    buys = lots.filter("size > 0").toDF("buyer", "asset", "buy_ts", "size", "buys")
    sells = lots.filter("size < 0").toDF("seller", "asset", "sell_ts", "size", "sells")
    negated_sells = sells.withColumn("size", negate_amount("size"))
    band = (-within_seconds, within_seconds)
    return band_join(
        buys, negated_sells, ["asset", "size"], ("buy_ts", "sell_ts"), band
    ).filter("buyer != seller")


def find_offsetting_pairs(
    trades: DataFrame, within_seconds: int = OFFSET_WINDOW_SECONDS
) -> DataFrame:
    """Aggregate `match_offsetting_lots` by account pair, with the number of buy/sell combinations in `matches`."""
    return (
        match_offsetting_lots(trades, within_seconds)
        .groupBy(
            least("buyer", "seller").alias("account_a"),
            greatest("buyer", "seller").alias("account_b"),
        )
        .agg(
            expr("sum(buys * sells) AS matches"),
            count_distinct("asset").alias("assets"),
            F.min(least("buy_ts", "sell_ts")).alias("first_ts"),
            F.max(greatest("buy_ts", "sell_ts")).alias("last_ts"),
        )
    )


def offsetting_trade_pairs(
    spark: SparkSession, data_dir: str, within_seconds: int = OFFSET_WINDOW_SECONDS
) -> DataFrame:
    """Return account pairs with offsetting trades, along with their match count, market count and time range."""
    return find_offsetting_pairs(
        TRADES.read(spark, data_dir, *TRADE_COLUMNS), within_seconds
    )


def cluster_accounts(
    pairs: DataFrame, owners: DataFrame, min_matches: int
) -> DataFrame:
    """Find connected components of addresses linked by ownership or by at least `min_matches` offsetting trades."""
    trade_edges = pairs.filter(col("matches") >= min_matches).selectExpr(
        "account_a AS a", "account_b AS b"
    )
    ownership_edges = owners.filter("id != owner").selectExpr(
        "least(id, owner) AS a", "greatest(id, owner) AS b"
    )
    edges = materialize(trade_edges.unionByName(ownership_edges).distinct())
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("links"))
    return (
        connected_components(edges)
        .join(degrees, "node")
        .selectExpr(
            "node AS address",
            "component AS cluster_id",
            "component_size AS cluster_size",
            "links",
        )
    )


def linked_account_clusters(
    spark: SparkSession, data_dir: str, min_matches: int = 2
) -> DataFrame:
    """Assign each linked address to a cluster of addresses that appear to be under common control."""
    pairs = offsetting_trade_pairs(spark, data_dir)
    return cluster_accounts(pairs, ACCOUNT_OWNERS.scan(spark, data_dir), min_matches)
