"""Keyed Parquet tables with atomic commits.

Plain Parquet has no MERGE, and overwriting a folder deletes the old rows before the new ones exist. Instead, each
commit writes new data files and then publishes a versioned manifest listing the table's files. A failed run leaves
the previous manifest as the current one, and its readers are unaffected because data files are never deleted.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from perplake.functions.amounts import total
from perplake.functions.periods import DAY, floor_to
from perplake.operators.probing import Probe
from perplake.operators.versions import get_latest_records, upsert
from perplake.sinks.files import SharedPath

# Inclusive (min, max) bounds; None means unbounded on that side.
Bounds = tuple[int | None, int | None]
UNBOUNDED: Bounds = (None, None)

# Commits with fewer than SMALL_CHANGE_ROWS rows are compacted once there are more than MAX_SMALL_CHANGES of them.
SMALL_CHANGE_ROWS = 1_000_000
MAX_SMALL_CHANGES = 30
# A broadcast lookup transfers a batch's keys five times: one shuffle plus two round trips through the driver.
# Up to this ratio of stored rows to batch rows, it is cheaper to shuffle the stored keys once.
MAX_SHUFFLED_KEYS_PER_ROW = 5

BUCKET_COLUMN = "_bucket"


@dataclass(frozen=True)
class DataFile:
    """Metadata for a Parquet file: its row count, min/max of the clustering column, and bucket ID."""

    folder: str
    name: str
    rows: int
    low: int | None
    high: int | None
    bucket: int = 0

    def overlaps(self, bounds: Bounds) -> bool:
        start, end = bounds
        return self.low is None or (
            (start is None or start <= self.high) and (end is None or self.low <= end)
        )


@dataclass(frozen=True)
class WriteCheck:
    """Pre-commit validation: `judge` receives the written row count and the sum of `figure`, and raises to abort."""

    figure: Column
    judge: Callable[[int, int], None]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data files, the folder written by this commit, and the last applied micro-batch ID.

    `appended` counts the rows appended since the last full rewrite, which also sets the number of `buckets`.
    `notes` holds custom metadata from the writer, such as the configuration that produced the rows.
    """

    number: int = 0
    files: tuple[DataFile, ...] = ()
    folder: str | None = None
    batch: int | None = None
    appended: int = 0
    buckets: int = 1
    notes: Mapping[str, Any] = field(default_factory=dict)


def _get_manifest_path(spark: SparkSession, path: str, number: int) -> SharedPath:
    return SharedPath(spark, f"{path}/versions/{number:012d}.json")


def _load_version(manifest_path: SharedPath) -> TableVersion:
    manifest = json.loads(manifest_path.read_text())
    return TableVersion(
        **{**manifest, "files": tuple(DataFile(**file) for file in manifest["files"])}
    )


def get_latest_version(spark: SparkSession, path: str) -> TableVersion:
    """Return the latest version of the table at `path`, or version 0 if the table does not exist."""
    latest = SharedPath(spark, f"{path}/versions/[0-9]*.json").last_match()
    return (
        _load_version(
            _get_manifest_path(spark, path, int(latest.removesuffix(".json")))
        )
        if latest
        else TableVersion()
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in columns
    )
    return spark.range(0).limit(0).selectExpr(*null_exprs)


class StoredTable:
    """A versioned table at `path`, pinned to the snapshot current when opened. A missing table reads as empty.

    Files are clustered by `cluster_by`, a timestamp or block column, so updating recent rows reads and rewrites only
    recent files. Writes with a streaming `batch` ID are idempotent: an already applied batch is skipped.
    Concurrency is optimistic: if two writers start from the same version, the second commit fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = ("id",),
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.cluster_by = cluster_by
        self.version = get_latest_version(spark, path)
        self._notes: dict[str, Any] = {}

    def reopened(self) -> "StoredTable":
        """Return a copy at the latest version, without listing the many manifests a long-running stream creates."""
        table = copy(self)
        while (
            manifest_path := _get_manifest_path(
                self.spark, self.path, table.version.number + 1
            )
        ).exists():
            table.version = _load_version(manifest_path)
        return table

    @property
    def row_count(self) -> int:
        return sum(file.rows for file in self.version.files)

    @property
    def high_water_mark(self) -> int | None:
        """The maximum stored value of the clustering column, or None if there is none."""
        return max(
            (file.high for file in self.version.files if file.high is not None),
            default=None,
        )

    def has_applied(self, batch: int | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return (
            batch is not None
            and self.version.batch is not None
            and batch <= self.version.batch
        )

    def read(self, covering: Bounds = UNBOUNDED) -> DataFrame:
        """Read the table, skipping files whose clustering column range does not overlap `covering`."""
        return self._read(
            [file for file in self.version.files if file.overlaps(covering)]
        )

    def read_near(self, probe: Probe) -> DataFrame:
        """Read the rows matching `probe`, skipping files outside its ranges of the clustering column."""
        return probe.matches(self._read(self._files_near(probe)), self.cluster_by)

    def without_stored(self, rows: DataFrame) -> DataFrame:
        """Deduplicate `rows` by key and drop the keys that are already in the table.

        Rows with the same key must have the same clustering value, so that only the days in `rows` need scanning. If
        `rows` is small relative to the stored rows for those days, the stored keys are not shuffled. Otherwise they
        are shuffled into an anti join that reuses the partitioning from deduplication.
        """
        deduped_df = get_latest_records(rows, self.key, self.key)
        if not self.version.files:
            return deduped_df
        probe = Probe.of(rows, self.key, self.cluster_by)
        candidate_files = self._files_near(probe)
        if (
            probe.is_small
            and sum(file.rows for file in candidate_files)
            > MAX_SHUFFLED_KEYS_PER_ROW * probe.rows
        ):
            return probe.unmatched(deduped_df, self.read_near(probe))
        # `deduped_df` is already sorted by key, and a sort-merge join avoids building a hash table of the stored keys.
        existing_df = probe.within_reach(
            self._read(candidate_files), self.cluster_by
        ).hint("merge")
        return deduped_df.join(existing_df, self.key, "left_anti")

    def read_last_written(self) -> DataFrame:
        """Read the files written by the latest commit."""
        return self._read(
            [file for file in self.version.files if file.folder == self.version.folder]
        )

    def files_at(self, number: int) -> Sequence[DataFile]:
        """Return the data files of the given table version."""
        return _load_version(_get_manifest_path(self.spark, self.path, number)).files

    def read_files(self, files: Iterable[DataFile]) -> DataFrame:
        """Read the rows of the given data files exactly as written."""
        return self._read(list(files))

    def note(self, notes: Mapping[str, Any]) -> None:
        """Stage JSON-serializable metadata for the next commit. Other metadata keys are preserved."""
        self._notes = {**self._notes, **notes}

    def publish_notes(self) -> None:
        """Publish any staged metadata changes in a metadata-only commit."""
        if (notes := {**self.version.notes, **self._notes}) != self.version.notes:
            self._publish(
                replace(self.version, number=self.version.number + 1, notes=notes)
            )

    def replace(
        self,
        rows: DataFrame,
        *,
        check: WriteCheck | None = None,
        batch: int | None = None,
    ) -> None:
        """Overwrite the table with `rows`, unless they fail `check`."""
        self._commit(self._grouped_by_day(rows), (), batch, check)

    def append(self, rows: DataFrame, *, batch: int | None = None) -> None:
        """Append rows whose keys are known to be new."""
        self._commit(rows, self.version.files, batch, appending=True)

    def append_new(self, rows: DataFrame, *, batch: int | None = None) -> DataFrame:
        """Append the deduplicated rows with new keys and return them, even when the batch is a replay."""
        if not self.has_applied(batch):
            self.append(self.without_stored(rows), batch=batch)
        return self.read_last_written()

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        covering: Bounds = UNBOUNDED,
        batch: int | None = None,
    ) -> None:
        """Rewrite the files containing any key in `updates_df` with `merge_fn(all their rows, updates_df)`.

        All matching rows must lie within `covering`, as files outside it are skipped. `updates_df` is evaluated
        more than once.
        """
        if self.has_applied(batch):
            return
        touched_files = self._files_holding(updates_df, covering)
        untouched_files = [
            file for file in self.version.files if file not in touched_files
        ]
        self._commit(
            self._grouped_by_day(merge_fn(self._read(list(touched_files)), updates_df)),
            untouched_files,
            batch,
        )

    def upsert(
        self,
        rows: DataFrame,
        *,
        newest_by: Sequence[str] = (),
        covering: Bounds = UNBOUNDED,
        batch: int | None = None,
    ) -> None:
        """Upsert whole rows by key. With `newest_by`, an existing row is kept if it is newer by those columns."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            if newest_by:
                return get_latest_records(
                    existing_df.unionByName(updates_df), self.key, newest_by
                )
            return upsert(existing_df, updates_df, self.key)

        self.merge(rows, apply_updates, covering=covering, batch=batch)

    def _read(self, files: Sequence[DataFile]) -> DataFrame:
        if not files:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{f.folder}/{f.name}" for f in files)
        )

    def _files_near(self, probe: Probe) -> list[DataFile]:
        return [
            file for file in self.version.files if probe.touches(file.low, file.high)
        ]

    def _buckets_wanted(self) -> int:
        """Return the number of buckets to use for the next full rewrite."""
        return 1

    def _bucket_of(self, buckets: int) -> Column:
        """Compute a row's bucket ID from its key, using the same hash as Spark's partitioning and bucketing."""
        return pmod(
            F.hash(*(col(name).cast(self.schema[name].dataType) for name in self.key)),
            buckets,
        )

    def _look_up(
        self, keys: DataFrame, files: Sequence[DataFile]
    ) -> tuple[Probe, list[DataFile]]:
        """Return a probe for `keys` and the subset of `files` left after bucket pruning."""
        probe = Probe.of(
            keys.withColumn(BUCKET_COLUMN, self._bucket_of(self.version.buckets)),
            self.key,
            BUCKET_COLUMN,
            cell=1,
        )
        return probe, [
            file for file in files if probe.touches(file.bucket, file.bucket)
        ]

    def _files_holding(self, updates_df: DataFrame, covering: Bounds) -> set[DataFile]:
        overlapping_files = [
            file for file in self.version.files if file.overlaps(covering)
        ]
        if not overlapping_files:
            return set()
        probe, candidate_files = self._look_up(updates_df, overlapping_files)
        if not candidate_files:
            return set()
        matched_df = probe.matches(
            self._read(candidate_files).select(*self.key, "_metadata.file_name")
        )
        matched_files = set(
            matched_df.select(self._bucket_of(self.version.buckets), "file_name")
            .distinct()
            .collect()
        )
        return {
            file
            for file in candidate_files
            if (file.bucket, file.name.rpartition("/")[2]) in matched_files
        }

    def _grouped_by_day(self, rows: DataFrame) -> DataFrame:
        """Rebalance by day, which splits large days across several files and coalesces small ones."""
        if not self.cluster_by:
            return rows
        return (
            rows.withColumn("_day", floor_to(self.cluster_by, DAY))
            .hint("rebalance", "_day")
            .drop("_day")
        )

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        buckets: int,
        check: WriteCheck | None = None,
    ) -> list[DataFile]:
        rows = rows.selectExpr(*(f"`{name}`" for name in self.schema.names)).to(
            self.schema
        )
        partition_cols = [BUCKET_COLUMN] if buckets > 1 else []
        if partition_cols:
            rows = rows.repartition(buckets, *self.key).withColumn(
                BUCKET_COLUMN, self._bucket_of(buckets)
            )
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*partition_cols, self.cluster_by)
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=partition_cols or None)

        cluster_col = (
            col(self.cluster_by) if self.cluster_by else lit(None).cast("bigint")
        )
        written_df = self.spark.read.schema(
            f"{self.schema.toDDL()}, {BUCKET_COLUMN} int"
        ).parquet(f"{self.path}/{folder}")
        agg_exprs = (
            F.count("*"),
            F.min(cluster_col),
            F.max(cluster_col),
            total(check.figure if check else lit(0)),
        )
        file_stats = (
            written_df.groupBy(BUCKET_COLUMN, "_metadata.file_name")
            .agg(*agg_exprs)
            .collect()
        )
        if check:
            check.judge(
                sum(stats[2] for stats in file_stats),
                sum(stats[-1] for stats in file_stats),
            )
        return [
            DataFile(
                folder,
                f"{BUCKET_COLUMN}={bucket}/{name}" if partition_cols else name,
                count,
                low,
                high,
                bucket or 0,
            )
            for bucket, name, count, low, high, _ in file_stats
        ]

    def _commit(
        self,
        rows: DataFrame,
        kept: Sequence[DataFile],
        batch: int | None,
        check: WriteCheck | None = None,
        appending: bool = False,
    ) -> None:
        if self.has_applied(batch):
            return
        folder = self._new_folder()
        buckets = self.version.buckets if kept else self._buckets_wanted()
        new_files = self._write(rows, folder, buckets, check)
        files = (*self._compacted(kept), *new_files)
        appended_count = (self.version.appended if kept else 0) + (
            sum(file.rows for file in new_files) if appending else 0
        )
        last_batch = self.version.batch if batch is None else batch
        notes = {**self.version.notes, **self._notes}
        self._publish(
            TableVersion(
                self.version.number + 1,
                files,
                folder,
                last_batch,
                appended_count,
                buckets,
                notes,
            )
        )

    def _compacted(self, files: Sequence[DataFile]) -> Sequence[DataFile]:
        """Compact the files of small commits if there are too many such commits, and return the resulting file list."""
        rows_per_folder = Counter()
        for file in files:
            rows_per_folder[file.folder] += file.rows
        small_folders = {
            folder
            for folder, row_count in rows_per_folder.items()
            if row_count < SMALL_CHANGE_ROWS
        }
        if len(small_folders) <= MAX_SMALL_CHANGES:
            return files
        df = self._grouped_by_day(
            self._read([file for file in files if file.folder in small_folders])
        )
        compacted_files = self._write(df, self._new_folder(), self.version.buckets)
        return [
            *(file for file in files if file.folder not in small_folders),
            *compacted_files,
        ]

    def _new_folder(self) -> str:
        return f"data-{self.version.number + 1}-{uuid4().hex}"

    def _publish(self, version: TableVersion) -> None:
        _get_manifest_path(self.spark, self.path, version.number).write_text(
            json.dumps(asdict(version))
        )
        self.version, self._notes = version, {}
