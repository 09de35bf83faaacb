"""Incrementally maintained sums over a stored table, reading each data file only once.

Data files are immutable, so partial sums are materialized per file. The table's totals combine the materialized sums of
the files it still contains with freshly computed sums of its other files. This stays correct after any refresh,
streaming batch, repair or backfill, whichever days it touches, and needs neither a cursor nor a lateness bound.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from perplake.functions.amounts import total, totals
from perplake.sinks.folding_table import AggregatingTable
from perplake.sinks.stored_table import DataFile, StoredTable

logger = logging.getLogger(__name__)

FILE_COLUMN = "_file"


@dataclass(frozen=True)
class Rollup:
    """Defines `sums` grouped by `keys` over an event table. Both map output column names to per-row SQL expressions.

    Null keys form their own group, and null values count as 0 in a sum.
    """

    name: str
    table: str
    keys: Mapping[str, str]
    sums: Mapping[str, str]


class KeptRollup:
    """A rollup over the opened snapshot of `events`, reusing the partial sums materialized by an earlier `refresh`.

    Sums materialized under a different rollup definition are ignored.
    """

    def __init__(self, rollup: Rollup, events: StoredTable):
        if isinstance(events, AggregatingTable):
            raise ValueError(
                f"{rollup.table}: a file of revised rows cannot be summed on its own"
            )
        self.rollup, self.events = rollup, events
        schema = self._sums_of(()).schema.toNullable().toDDL()
        self._kept = StoredTable(
            events.spark, f"{events.path}/rollups/{rollup.name}", schema, [FILE_COLUMN]
        )

    def read(self) -> DataFrame:
        """Return one row of sums per key, scanning only the event files added since the last `refresh`."""
        added, removed = self._changed_files()
        sums = self._sums_of(added)
        if len(added) < len(self.events.version.files):
            sums = sums.unionByName(
                self._kept.read().join(
                    self._names_of(removed), FILE_COLUMN, "left_anti"
                )
            )
        return sums.groupBy(*self.rollup.keys).agg(*totals(*self.rollup.sums))

    def refresh(self) -> int:
        """Materialize the sums of added files and delete those of removed files. Return the number of events read."""
        added, removed = self._changed_files()
        if added or removed:
            sums = self._sums_of(added)
            self._kept.note(
                {
                    "definition": asdict(self.rollup),
                    "version": self.events.version.number,
                }
            )
            if len(added) == len(self.events.version.files):
                self._kept.replace(sums)
            elif removed:
                self._kept.merge(
                    self._names_of(removed),
                    lambda df, stale: df.join(stale, FILE_COLUMN, "anti").unionByName(
                        sums
                    ),
                )
            else:
                self._kept.append(sums)
        logger.info(
            "%s: summed %d new files and forgot %d",
            self.rollup.name,
            len(added),
            len(removed),
        )
        return sum(file.rows for file in added)

    def _changed_files(self) -> tuple[set[DataFile], set[DataFile]]:
        """Return the current files without materialized sums, and the materialized files no longer in the table."""
        metadata = self._kept.version.notes
        current_files = set(self.events.version.files)
        definition_matches = metadata.get("definition") == asdict(self.rollup)
        materialized_files = (
            set(self.events.files_at(metadata["version"]))
            if definition_matches
            else set()
        )
        return current_files - materialized_files, materialized_files - current_files

    def _sums_of(self, files: Collection[DataFile]) -> DataFrame:
        keys = (expr(sql).alias(name) for name, sql in self.rollup.keys.items())
        sums = (total(expr(sql)).alias(name) for name, sql in self.rollup.sums.items())
        file_name = col("_metadata.file_name") if files else lit("")
        return (
            self.events.read_files(files)
            .groupBy(file_name.alias(FILE_COLUMN), *keys)
            .agg(*sums)
        )

    def _names_of(self, files: Collection[DataFile]) -> DataFrame:
        """Return the file names as a DataFrame. They are unique because Spark includes a random write id in each."""
        return self.events.spark.createDataFrame(
            pa.table(
                {FILE_COLUMN: pa.array([file.name for file in files], pa.string())}
            )
        )
