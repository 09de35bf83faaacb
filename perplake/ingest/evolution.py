"""Schema evolution for stored tables whose configuration changes.

Each table version records the configuration it was written with. Columns can be dropped, or added and then populated
for all historical rows. Any other change would make existing rows inconsistent with new ones, so it is rejected until
a full backfill replaces them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from perplake.functions.amounts import total
from perplake.functions.decoding import decode_with_bad_value_count
from perplake.ingest.entities import Entity
from perplake.operators.versions import get_latest_records
from perplake.sinks.stored_table import StoredTable
from perplake.workspace import materialize


class ConfigurationChangedError(ValueError):
    """Raised when the configuration is incompatible with the stored table. The table is left unchanged."""


@dataclass(frozen=True)
class SchemaDiff:
    """The columns that a configuration adds or drops relative to the stored table."""

    added: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped)


@dataclass(frozen=True)
class ColumnBackfillResult:
    """The backfilled `rows`, the number still `found` in the source, and the bad value count of the added columns."""

    rows: DataFrame
    found: int
    bad_values: int


def _find_config_conflicts(stored_entity: Entity, new_entity: Entity) -> Iterator[str]:
    def get_settings(entity: Entity) -> dict[str, str | None]:
        return {
            "the key": ", ".join(entity.feed.key),
            "the cursor": entity.cursor,
            "the order of revisions": ", ".join(entity.revision),
            **{
                f"the type of {name}": encoding.name
                for name, encoding in (entity.encodings | entity.revision).items()
            },
            **{
                f"the source field of {name}": entity.path_of(name)
                for name in entity.columns
            },
        }

    new_settings = get_settings(new_entity)
    for name, old_value in get_settings(stored_entity).items():
        if new_settings.get(name, old_value) != old_value:
            yield f"{name} changed from {old_value or 'none'} to {new_settings[name] or 'none'}"


def diff_schema(entity: Entity, table: StoredTable) -> SchemaDiff:
    """Return the columns added or dropped relative to `table`. Any other change raises an error that describes it."""
    stored_entity = Entity.of_version(table.version)
    if stored_entity is None:
        return SchemaDiff()
    if conflicts := list(_find_config_conflicts(stored_entity, entity)):
        raise ConfigurationChangedError(
            f"{entity.table}: {'; '.join(conflicts)}. Only a backfill may change this."
        )
    added, dropped = (
        tuple(name for name in left.columns if name not in right.columns)
        for left, right in ((entity, stored_entity), (stored_entity, entity))
    )
    return SchemaDiff(added, dropped)


def require_same_schema(entity: Entity, table: StoredTable) -> None:
    """Raise on any schema change. For incremental writers, which see only new rows and cannot backfill a column."""
    if diff := diff_schema(entity, table):
        names = ", ".join(diff.added + diff.dropped)
        raise ConfigurationChangedError(
            f"{entity.table}: the table differs in the columns {names}. Sync it first."
        )


def backfill_columns(
    entity: Entity, added_cols: tuple[str, ...], stored_df: DataFrame, raw_df: DataFrame
) -> ColumnBackfillResult:
    """Populate `added_cols` for each row of `stored_df` from the `raw_df` row with the same key and revision.

    Existing values are preserved and `bad_values` is recomputed. Rows no longer in the source get nulls in the new
    columns.
    """
    join_keys = [*entity.feed.key, *entity.revision]
    encodings = entity.revision | entity.encodings
    bad_flags = (encodings[name].is_bad(f"`{name}`").cast("int") for name in added_cols)
    decoded_df = decode_with_bad_value_count(
        raw_df.withColumn("_added_bad", sum(bad_flags, lit(0))), encodings, "_added_bad"
    )
    backfill_cols = [name for name in added_cols if name not in join_keys]
    candidates_df = decoded_df.select(
        *join_keys, *backfill_cols, "_added_bad", col("bad_values").alias("_all_bad")
    )
    matched_df = materialize(
        get_latest_records(candidates_df, join_keys, join_keys).join(
            stored_df, join_keys, "left_semi"
        )
    )
    joined_df = stored_df.drop(*backfill_cols).join(
        matched_df.drop("_added_bad"), join_keys, "left"
    )
    backfilled_df = joined_df.withColumn(
        "bad_values", coalesce("_all_bad", "bad_values")
    ).drop("_all_bad")
    return ColumnBackfillResult(
        backfilled_df, *matched_df.agg(count("*"), total("_added_bad")).first()
    )
