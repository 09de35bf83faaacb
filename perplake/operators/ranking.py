"""Exact order statistics for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from perplake.operators.joins import join_null_safe
from perplake.operators.running import with_running_aggregates


def _magnitude_bucket(value_col: str) -> Column:
    """Return ordered log-scale buckets, about 0.4% wide, that spread values over tasks without knowing their range."""
    return expr(
        f"bigint(signum({value_col})) * floor(256 * log1p(abs(double({value_col})) * 1e12))"
    )


def with_dense_rank(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Add `rank`, the 1-based dense rank within each group by descending `score_col`.

    Only distinct scores are ranked, so a score shared by most rows is processed as a single row.
    """
    scores_df = (
        df.select(*group_cols, score_col)
        .distinct()
        .withColumns({"_order": -col(score_col), "rank": lit(1)})
    )
    ranked_df = with_running_aggregates(
        scores_df,
        group_cols,
        "_order",
        sums={"rank": "rank"},
        span=_magnitude_bucket("_order"),
    )
    return df.join(
        ranked_df.select(*group_cols, score_col, col("rank").cast("int")),
        [*group_cols, score_col],
        "left",
    )


def exact_median(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's `median` from one row per group and non-null value, with its frequency in `weight_col`.

    If the total frequency is even, the median is the mean of the two middle values.
    """
    group_sizes_df = counts_df.groupBy(*group_cols).agg(
        F.sum(weight_col).alias("_size")
    )
    cumulative_df = with_running_aggregates(
        counts_df,
        group_cols,
        value_col,
        sums={"_through": weight_col},
        span=_magnitude_bucket(value_col),
    )
    middle_df = join_null_safe(cumulative_df, group_sizes_df, group_cols).filter(
        f"2 * _through >= _size AND 2 * (_through - {weight_col}) <= _size"
    )
    return middle_df.groupBy(*group_cols).agg(avg(value_col).alias("median"))
