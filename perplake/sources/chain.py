"""Flatten block headers and the contract call results landed with them into typed rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from perplake.functions.decoding import HEX, Encoding, decode_without_inlining
from perplake.sources.feeds import (
    FEE_RATE_FIELDS,
    GLOBAL_FIELDS,
    MARKET_FIELDS,
    POSITION_DETAILS,
    POSITION_FIELDS,
    SETTING_FIELDS,
)


def _build_decode_exprs(prefix: str, fields: Mapping[str, Encoding]) -> dict[str, str]:
    return {
        name: f"{encoding.sql(prefix + name)} AS {name}"
        for name, encoding in fields.items()
    }


_MARKET_EXPRS = _build_decode_exprs("item.", MARKET_FIELDS) | _build_decode_exprs(
    "item.fee_rates.", FEE_RATE_FIELDS
)
_POSITION_COLUMNS = {**POSITION_DETAILS.columns, **POSITION_FIELDS}


def get_head_block(blocks_df: DataFrame) -> int | None:
    """Return the highest block number, or None if there is none. Call once per run so all steps use the same block."""
    return blocks_df.agg(F.max("block")).first()[0]


def _get_latest_block_row(
    blocks_df: DataFrame, condition: str, *columns: str
) -> DataFrame:
    return (
        blocks_df.filter(condition)
        .select("block", *columns)
        .orderBy(desc("block"))
        .limit(1)
    )


def _explode_last_per_key(blocks_df: DataFrame, array_col: str, key: str) -> DataFrame:
    """Explode the last `item` per non-null hex `key` in `array_col`. Deduplicating within the row avoids a shuffle."""
    reversed_keys_expr = (
        f"reverse(transform({array_col}, item -> {HEX.sql(f'item.{key}')}))"
    )
    last_item_expr = (
        f"element_at({array_col}, -int(array_position(keys_from_end, name)))"
    )
    return blocks_df.withColumn("keys_from_end", expr(reversed_keys_expr)).withColumn(
        "item",
        expr(
            f"explode(transform(array_distinct(array_compact(keys_from_end)), name -> {last_item_expr}))"
        ),
    )


def explode_market_entries(blocks_df: DataFrame) -> DataFrame:
    """Return one row per `entry` in each block's markets array, including fee rates. Failed calls produce no rows."""
    entries_df = blocks_df.selectExpr(
        "block", "ts", "posexplode(markets) AS (entry, item)"
    )
    return entries_df.selectExpr("block", "entry", "ts", *_MARKET_EXPRS.values())


def get_market_states(
    blocks_df: DataFrame, *fields: str, key: str = "asset"
) -> DataFrame:
    """Return `fields` per block and non-null `key`, keeping the last entry if a market is duplicated in a block."""
    markets_df = _explode_last_per_key(
        blocks_df.filter("markets IS NOT NULL"), "markets", key
    )
    return markets_df.selectExpr(
        "block", "ts", *(_MARKET_EXPRS[name] for name in (key, *fields))
    )


def get_latest_market_states(
    blocks_df: DataFrame, *fields: str, key: str = "asset"
) -> DataFrame:
    """Return the market states at the latest block with any markets. Derived from one row, so safe to broadcast."""
    return get_market_states(
        _get_latest_block_row(blocks_df, "size(markets) > 0", "ts", "markets"),
        *fields,
        key=key,
    )


def get_latest_market_settings(blocks_df: DataFrame) -> DataFrame:
    """Return the liquidation settings per `market_key` from the latest block with settings. Safe to broadcast."""
    settings_df = _explode_last_per_key(
        _get_latest_block_row(blocks_df, "settings IS NOT NULL", "settings"),
        "settings",
        "market_key",
    )
    return settings_df.selectExpr(
        *_build_decode_exprs("item.", SETTING_FIELDS).values()
    )


def get_latest_global_settings(blocks_df: DataFrame) -> DataFrame:
    """Return the exchange-wide settings from the latest block that has them (at most one row)."""
    return _get_latest_block_row(
        blocks_df, "globals IS NOT NULL", "globals"
    ).selectExpr(*_build_decode_exprs("globals.", GLOBAL_FIELDS).values())


def read_position_details(
    spark: SparkSession,
    data_dir: str,
    *fields: str,
    latest_only: bool = False,
    **read_as: Encoding,
) -> DataFrame:
    """Read position call results, one per block, market and account. `fields` may include fields nested in `pos`."""
    raw_df = POSITION_DETAILS.raw(spark, data_dir)
    if latest_only:
        raw_df = raw_df.filter(col("block") == get_head_block(raw_df))
    encodings = {
        name: _POSITION_COLUMNS[name] for name in (*POSITION_DETAILS.key, *fields)
    } | read_as
    return decode_without_inlining(raw_df.select("*", "pos.*"), encodings).distinct()
