"""Running aggregates that scale to skewed keys.

A window partitioned only by account or market sends the hottest key through a single task. These operators split
each key's history into spans, process the spans in parallel, and carry one summary row from each span to the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    spark_partition_id,
    when,
)

from perplake.functions.amounts import negate_amount, net
from perplake.functions.periods import WEEK, floor_to
from perplake.workspace import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = "ts",
    *,
    sums: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    span: Column | None = None,
) -> DataFrame:
    """Add each key's running `sums` and `latest` non-null values; both map an output column to its input column.

    A row's aggregates include all rows with the same `order_col`, which must not be null. `span` must be non-decreasing
    in `order_col`, and defaults to weekly buckets of epoch seconds. Pre-aggregate the input to one row per key and
    `order_col`, so that the span width bounds the size of a window partition regardless of skew.
    """
    sums, latest = sums or {}, latest or {}

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            **{source: F.sum(source).over(window) for source in sums.values()},
            **{
                source: last(source, ignorenulls=True).over(window)
                for source in latest.values()
            },
        }

    bucketed_df = df.withColumn(
        "_span", floor_to(order_col, WEEK) if span is None else span
    )
    span_summary_df = bucketed_df.groupBy(*keys, "_span").agg(
        *(F.sum(source).alias(source) for source in sums.values()),
        *(
            expr(f"max_by(`{source}`, nvl2(`{source}`, {order_col}, NULL))").alias(
                source
            )
            for source in latest.values()
        ),
    )
    prior_spans_window = (
        Window.partitionBy(*keys)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A seed row has a null `order_col`, so it sorts first in its span and initialises the running aggregates.
    seed_df = span_summary_df.withColumns(aggregate_over(prior_spans_window))
    running_aggs = aggregate_over(Window.partitionBy(*keys, "_span").orderBy(order_col))
    return (
        bucketed_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            {name: running_aggs[source] for name, source in {**sums, **latest}.items()}
        )
        .filter(col(order_col).isNotNull())
        .drop("_span")
    )


def as_of_join(
    left: DataFrame,
    timeline_df: DataFrame,
    keys: Sequence[str],
    *,
    sums: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> DataFrame:
    """Add to each `left` row the `sums` and `latest` values of its key's `timeline_df` rows at or before its `ts`.

    `timeline_df` has one row per key and second. The added columns are null for a row that precedes them all. This only
    sorts the distinct timestamps, whereas an inequality join would pair every left row with every earlier event.
    """
    join_keys = [*keys, "ts"]
    lookup_keys_df = left.select(*join_keys).distinct().withColumn("_asked", lit(True))
    running_df = with_running_aggregates(
        timeline_df.unionByName(lookup_keys_df, allowMissingColumns=True),
        keys,
        sums={name: name for name in sums},
        latest={name: name for name in latest},
    )
    return left.join(
        running_df.filter("_asked").select(*join_keys, *sums, *latest),
        join_keys,
        "left",
    )


def with_range_buckets(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition `df` by `order_cols` into buckets of similar size, and add the bucket id as `output_col`.

    Boundaries follow the data, so they can also split a hot key or second if `order_cols` ends with a unique column.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(output_col, spark_partition_id())
    )


def with_latest_value(
    facts_df: DataFrame,
    timeline_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    unique: str,
) -> DataFrame:
    """Add to each fact the latest `value_col` for its key in `timeline_df` at or before its `ts`, or null if none.

    Unlike `as_of_join`, this reads the facts once and sorts them together with the timeline, which suits a fact table
    larger than the timeline. `unique` names a non-null unique fact column, used to spread a hot second over tasks.
    """
    merged_df = with_range_buckets(
        facts_df.unionByName(timeline_df, allowMissingColumns=True),
        [*keys, "ts", unique],
        "_part",
    )
    filled_df = with_running_aggregates(
        merged_df, keys, latest={value_col: value_col}, span=col("_part")
    )
    return filled_df.filter(col(unique).isNotNull()).drop("_part")


def _with_balance_before(updates_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the balance `before` each update: the sum of earlier additions, offset to match the most recent reset."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    reset_offset = when(col("reset").isNotNull(), net("reset", less=["added_before"]))
    return (
        updates_df.withColumn(
            "added_before", coalesce(F.sum("added").over(preceding_window), lit(0))
        )
        .withColumn(
            "shift",
            coalesce(
                last(reset_offset, ignorenulls=True).over(preceding_window), lit(0)
            ),
        )
        .withColumn("before", net("added_before", "shift"))
    )


def to_balance_changes(
    updates_df: DataFrame, keys: Sequence[str], span_seconds: int = WEEK
) -> DataFrame:
    """Convert updates that reset or increment a balance into `change` deltas whose running sum is the balance.

    `updates_df` has one row per key and `ts`: the balance is set to `reset`, if not null, and then incremented by
    `added`. Other columns pass through. Each span is computed from an opening balance of 0, which only affects its
    first reset; a correction row at that `ts`, with nulls in the other columns, subtracts the actual opening balance.
    """
    passthrough_cols = [
        name for name in updates_df.columns if name not in ("reset", "added")
    ]
    is_reset = col("reset").isNotNull()
    bucketed_df = updates_df.withColumn("_span", floor_to("ts", span_seconds))
    changes_df = _with_balance_before(
        bucketed_df, Window.partitionBy(*keys, "_span").orderBy("ts")
    ).withColumn(
        "change",
        when(is_reset, net("reset", "added", less=["before"])).otherwise(col("added")),
    )

    has_reset = col("ts").isNotNull()
    span_updates_df = (
        changes_df.groupBy(*keys, "_span")
        .agg(
            F.min(when(is_reset, col("ts"))).alias("ts"),
            F.sum("change").alias("closing"),
        )
        .withColumns(
            {
                "reset": when(has_reset, col("closing")),
                "added": when(has_reset, 0).otherwise(col("closing")),
            }
        )
    )
    corrections_df = (
        _with_balance_before(
            span_updates_df, Window.partitionBy(*keys).orderBy("_span")
        )
        .filter(has_reset & (col("before") != 0))
        .select(*keys, "ts", negate_amount("before").alias("change"))
    )
    return changes_df.select(*passthrough_cols, "change").unionByName(
        corrections_df, allowMissingColumns=True
    )
