"""Pivot between long format and the wide, one-column-per-asset format used by spreadsheets and charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when


def get_last_rows(df: DataFrame, order_col: str, count: int) -> DataFrame:
    """Return the `count` rows with the highest `order_col`, in ascending order."""
    return df.orderBy(desc(order_col)).limit(count).orderBy(order_col)


def _unique_pivot_column_names(keys: Sequence[str], assets: Sequence[str]) -> list[str]:
    """Return a column name per asset, appending underscores on collision. Spark column names are case-insensitive."""
    used_names = {"", *(key.lower() for key in keys)}
    column_names = []
    for name in assets:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names.append(name)
    return column_names


def pivot_assets(
    df: DataFrame, keys: Sequence[str], value_col: str, assets: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key: the `keys` columns, then one column per asset with its `value_col`, or null."""
    asset_aggs = [
        F.max(when(col("asset") == asset, col(value_col))) for asset in assets
    ]
    wide_df = (
        df.groupBy(*keys).agg(*asset_aggs)
        if asset_aggs
        else df.select(*keys).distinct()
    )
    return wide_df.toDF(*keys, *_unique_pivot_column_names(keys, assets))


def unpivot_assets(
    wide_df: DataFrame, keys: Sequence[str], value_col: str, assets: Sequence[str]
) -> DataFrame:
    """Unpivot the result of `pivot_assets` to long format. Nulls are kept, so every key has a row for every asset."""
    positional_cols = [f"_{index}" for index in range(len(assets))]
    long_df = wide_df.toDF(*keys, *positional_cols).unpivot(
        list(keys), positional_cols, "asset", value_col
    )
    return long_df.replace(
        dict(zip(positional_cols, assets, strict=True)), subset=["asset"]
    )
