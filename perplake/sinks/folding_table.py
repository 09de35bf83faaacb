"""Merge-on-read tables for randomly distributed key updates, where copy-on-write would rewrite nearly every file.

Changes are appended, so a write produces no more rows than its input. A reducer (`fold`), such as taking the latest
record per key or summing its measures, merges each key's rows at read time. Once appended rows outnumber base rows, the
next write compacts the table, which keeps it within about twice its compacted size at a constant amortized cost per row.

Each file holds the keys of one hash bucket, so looking up or replacing a key reads only the files in its bucket.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from perplake.functions.amounts import totals
from perplake.operators.versions import get_latest_records
from perplake.sinks.stored_table import UNBOUNDED, Bounds, DataFile, StoredTable

MIN_BUCKETS = 16
# Approximate maximum rows per bucket when sizing a table. It is rebucketed once its buckets average twice this size.
BUCKET_ROWS = 2_000_000

type Fold = Callable[[DataFrame], DataFrame]


def make_upsert_reducer(key: Sequence[str], order_by: Sequence[str]) -> Fold:
    """Return a reducer that keeps the latest record per key, so an older row never overwrites a newer one."""
    return lambda df: get_latest_records(df, key, order_by)


def make_sum_reducer(key: Sequence[str], measures: Sequence[str]) -> Fold:
    return lambda df: df.groupBy(*key).agg(*totals(*measures))


class AggregatingTable(StoredTable):
    """A merge-on-read table whose contents are `fold` applied to all added rows, whether already reduced or not.

    Bucketing adds a shuffle and one file per bucket to every write, so a table that is only read by full scans does
    not need to be `bucketed`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold: Fold,
        cluster_by: str | None = None,
        bucketed: bool = True,
    ):
        super().__init__(spark, path, schema, key, cluster_by)
        self._fold = fold
        self._bucketed = bucketed

    @property
    def row_count(self) -> int:
        return self.read().count() if self.version.appended else super().row_count

    @property
    def high_water_mark(self) -> int | None:
        max_written = super().high_water_mark
        if max_written is None or not self.version.appended:
            return max_written
        # The highest row written may have been superseded by a lower one, and other keys may then lie between the two.
        max_merged = self._highest_from(max_written)
        return (
            max_merged if max_merged == max_written else self._highest_from(max_merged)
        )

    def read(self, covering: Bounds = UNBOUNDED) -> DataFrame:
        if covering == UNBOUNDED or not self.version.appended:
            return self._folded(super().read(covering))
        comparisons = zip((">=", "<="), covering, strict=True)
        predicate = " AND ".join(
            f"`{self.cluster_by}` {op} {bound}"
            for op, bound in comparisons
            if bound is not None
        )
        return self.read_matching(super().read(covering).filter(predicate))

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, reading only their buckets and reducing only the matching rows."""
        if not self.version.files:
            return self.read()
        probe, files = self._look_up(keys, self.version.files)
        return self._folded(probe.matches(self._read(files)))

    def add(self, changes: DataFrame, *, batch: int | None = None) -> None:
        changes = changes.select(*self.schema.names)
        if 2 * self.version.appended >= super().row_count:
            self.replace(self._fold(super().read().unionByName(changes)), batch=batch)
        else:
            self.append(self._fold(changes), batch=batch)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        **options,
    ) -> None:
        super().merge(
            changes,
            lambda existing, incoming: combine(self._folded(existing), incoming),
            **options,
        )

    def _files_holding(self, changes: DataFrame, covering: Bounds) -> set[DataFile]:
        needs_rebucketing = super().row_count > 2 * BUCKET_ROWS * self.version.buckets
        if needs_rebucketing:
            return set(self.version.files)
        return super()._files_holding(
            changes, UNBOUNDED if self.version.appended else covering
        )

    def _buckets_wanted(self) -> int:
        if not self._bucketed:
            return 1
        # The size of the initial load is not known in advance, so use the cluster's parallelism as a proxy.
        return max(
            MIN_BUCKETS,
            self.spark.sparkContext.defaultParallelism,
            super().row_count // BUCKET_ROWS,
        )

    def _grouped_by_day(self, rows: DataFrame) -> DataFrame:
        """Return `rows` unchanged: buckets determine the files, and each is still sorted by the clustering column."""
        return rows

    def _highest_from(self, start: int | None) -> int | None:
        return self.read((start, None)).agg({self.cluster_by: "max"}).first()[0]

    def _folded(self, rows: DataFrame) -> DataFrame:
        return (self._fold(rows) if self.version.appended else rows).select(
            *self.schema.names
        )
