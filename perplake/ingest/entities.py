"""Entity table definitions: which columns of each feed are stored and how each table is refreshed."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from importlib.resources import files
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from perplake.functions.decoding import (
    ENCODINGS,
    STRING,
    Encoding,
    nest_columns,
    quote_path,
    typed_schema,
    verbatim,
)
from perplake.operators.versions import get_latest_records
from perplake.sinks.folding_table import AggregatingTable
from perplake.sinks.stored_table import StoredTable, TableVersion
from perplake.sources.feeds import (
    FEED_PAGES,
    FUNDING_RATES,
    ORDERS,
    POSITION_VERSIONS,
    STAT_VERSIONS,
    TRADES,
    TRANSFERS,
    Feed,
)
from perplake.sources.pages import RECORD_ORDER, PageEntity, parse_page_elements

# Stored with every row: its bad value count, the run that first inserted it, and the type of run that last wrote it.
AUDIT_COLUMNS = {"bad_values": "int", "first_run": "int", "written_by": "string"}
PAGE_COLUMNS = dict(zip(RECORD_ORDER, map(verbatim, ("bigint", "int")), strict=True))
CONFIG_METADATA_KEY = "configuration"


@dataclass(frozen=True)
class Entity:
    """Definition of a stored table with one row per key of `feed`.

    With a `cursor`, refreshes are incremental and read only rows at or above the highest stored cursor value. Without
    one, the rows are mutable state and every run rebuilds the table. `types` overrides the feed's encodings.

    `fields` maps a column to its dotted source path when the names differ. A `paged` entity is landed as JSON pages
    under the feed's name; later pages supersede earlier ones, and a refresh never deletes rows.
    """

    table: str
    feed: Feed
    columns: tuple[str, ...]
    cursor: str | None = None
    types: Mapping[str, Encoding] = field(default_factory=dict)
    fields: Mapping[str, str] = field(default_factory=dict)
    paged: bool = False

    def __post_init__(self) -> None:
        untyped_cols = sorted(
            {*self.columns, *self.fields, *self.feed.identity}
            - self.feed.columns.keys()
        )
        if untyped_cols:
            raise ValueError(f"{self.table}: no type for {', '.join(untyped_cols)}")
        missing_cols = [
            name
            for name in (*self.feed.key, self.cursor)
            if name and name not in self.columns
        ]
        if missing_cols:
            raise ValueError(
                f"{self.table}: the key and cursor must be stored, but {', '.join(missing_cols)} is not"
            )
        if self.cursor and not self._is_whole_number(self.cursor):
            raise ValueError(
                f"{self.table}: the cursor must be a whole number, such as epoch seconds or a block"
            )
        if self.paged and (self.feed.identity != ("id",) or self.path_of("id") != "id"):
            raise ValueError(
                f"{self.table}: the records of pages are keyed by their id"
            )

    def _is_whole_number(self, column: str) -> bool:
        return column in self.columns and self.encodings[column].value_type == "bigint"

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> "Entity":
        """Build an entity from a parsed JSON config.

        The config requires `table`, `columns`, `types` and exactly one of `feed` (a Parquet feed) or `pages` (the
        entity name in the landed pages). `fields`, `key`, `cursor` and `version` are optional.
        """
        if ("feed" in config) == ("pages" in config):
            raise ValueError(
                f"{config['table']}: name either a feed or the entity of pages"
            )
        unknown_types = sorted(set(config["types"].values()) - set(ENCODINGS))
        if unknown_types:
            raise ValueError(
                f"{config['table']}: unknown types {unknown_types}; choose from {sorted(ENCODINGS)}"
            )
        types = {
            name: ENCODINGS[type_name] for name, type_name in config["types"].items()
        }
        source_name = config.get("feed") or config["pages"]
        feed = Feed(
            source_name, types, tuple(config.get("key", ["id"])), config.get("version")
        )
        source_options = {
            "fields": config.get("fields", {}),
            "paged": "pages" in config,
        }
        return cls(
            config["table"],
            feed,
            tuple(config["columns"]),
            config.get("cursor"),
            **source_options,
        )

    def to_config(self) -> dict[str, Any]:
        """Serialize to a JSON config from which `from_config` rebuilds an entity with the same table."""
        types = {
            name: self.feed.columns[name] for name in self.feed.identity
        } | self.encodings
        return {
            "table": self.table,
            "pages" if self.paged else "feed": self.feed.name,
            "key": list(self.feed.key),
            "version": self.feed.version,
            "cursor": self.cursor,
            "columns": list(self.columns),
            "fields": {
                name: path for name, path in self.fields.items() if name in types
            },
            "types": {name: encoding.name for name, encoding in types.items()},
        }

    @classmethod
    def of_version(cls, version: TableVersion) -> "Entity | None":
        """Return the entity as configured when this table version was written, or None if no config was recorded."""
        config = version.notes.get(CONFIG_METADATA_KEY)
        return None if config is None else cls.from_config(config)

    @property
    def encodings(self) -> dict[str, Encoding]:
        return {
            name: self.types.get(name, self.feed.columns[name]) for name in self.columns
        }

    @property
    def revision(self) -> dict[str, Encoding]:
        """The columns that order the revisions of a key. Empty for immutable events."""
        if self.paged:
            return PAGE_COLUMNS
        return (
            {self.feed.version: self.feed.columns[self.feed.version]}
            if self.feed.version
            else {}
        )

    def path_of(self, column: str) -> str:
        return self.fields.get(column, column)

    @property
    def source(self) -> Feed:
        """The raw feed the entity is read from, with the source's field names."""
        if self.paged:
            return FEED_PAGES
        return replace(
            self.feed,
            columns=nest_columns(
                {
                    self.path_of(name): encoding
                    for name, encoding in self.feed.columns.items()
                }
            ),
        )

    def flatten(self, raw_df: DataFrame) -> DataFrame:
        """Map `source` rows to the entity's column names without decoding. Pages go through `parse_page_elements`."""
        if not self.paged:
            return raw_df.withColumns(
                {name: expr(quote_path(path)) for name, path in self.fields.items()}
            )
        non_key_cols = {
            name: encoding
            for name, encoding in self.feed.columns.items()
            if name != "id"
        }
        raw_fields = {
            name: (self.path_of(name), verbatim(encoding.raw_type))
            for name, encoding in non_key_cols.items()
        }
        return parse_page_elements(
            raw_df.filter(col("entity") == self.feed.name),
            PageEntity(self.feed.name, raw_fields),
        )

    def open(self, spark: SparkSession, warehouse: str) -> StoredTable:
        """Open the current version of the entity's table, as an `AggregatingTable` if it has `revision` columns."""
        path = f"{warehouse}/{self.table}"
        key = self.feed.key
        schema = ", ".join(
            [
                typed_schema(self.encodings | self.revision),
                *map(" ".join, AUDIT_COLUMNS.items()),
            ]
        )
        cluster_by = self.cursor or ("ts" if self._is_whole_number("ts") else None)
        if self.revision:
            return AggregatingTable(
                spark, path, schema, key, self._newest_revisions, cluster_by
            )
        return StoredTable(spark, path, schema, key, cluster_by)

    def _newest_revisions(self, df: DataFrame) -> DataFrame:
        """Keep the latest revision per key. Ties go to the copy stored first, so redelivery is idempotent."""
        ranked_df = df.withColumn("_seniority", -col("first_run"))
        return get_latest_records(
            ranked_df, self.feed.key, [*self.revision, "_seniority"]
        ).drop("_seniority")

    def open_quarantine(self, spark: SparkSession, warehouse: str) -> StoredTable:
        """Open the quarantine table, which stores each malformed page once, with its body, so it can be refetched."""
        schema = "page_id bigint, broken_body string"
        return StoredTable(
            spark,
            f"{warehouse}/{self.table}_quarantine",
            schema,
            ["page_id"],
            "page_id",
        )


def _columns_except(feed: Feed, *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in feed.columns if name not in excluded)


TRADE_TABLE = Entity(
    "trades", TRADES, _columns_except(TRADES, "indexed_at"), cursor="ts"
)
TRANSFER_TABLE = Entity(
    "transfers", TRANSFERS, _columns_except(TRANSFERS, "indexed_at"), cursor="ts"
)
# Orders keep their market key hex-encoded because it is passed back to the contracts in that form.
ORDER_TABLE = Entity(
    "futures_orders",
    ORDERS,
    _columns_except(ORDERS, "indexed_at"),
    cursor="ts",
    types={"market_key": STRING},
)
FUNDING_TABLE = Entity(
    "funding_rates",
    FUNDING_RATES,
    _columns_except(FUNDING_RATES, "indexed_at"),
    cursor="ts",
)
POSITION_TABLE = Entity(
    "positions",
    POSITION_VERSIONS,
    _columns_except(POSITION_VERSIONS, "block", "market"),
)
STATS_TABLE = Entity("stats", STAT_VERSIONS, _columns_except(STAT_VERSIONS, "block"))

ENTITIES = (
    TRADE_TABLE,
    TRANSFER_TABLE,
    ORDER_TABLE,
    FUNDING_TABLE,
    POSITION_TABLE,
    STATS_TABLE,
)


def load_entity_configs(config_dir: str | None = None) -> list[Entity]:
    """Load entities from the JSON files in a local directory, by default the bundled configs for paged entities."""
    config_path = Path(config_dir) if config_dir else files(__package__) / "configs"
    config_files = sorted(
        (file for file in config_path.iterdir() if file.name.endswith(".json")),
        key=lambda file: file.name,
    )
    return [Entity.from_config(json.loads(file.read_text())) for file in config_files]


def find_entity(name_or_path: str) -> Entity:
    """Look up a built-in entity by table name, falling back to loading a JSON config from the given path."""
    builtin_entities = {
        entity.table: entity for entity in (*ENTITIES, *load_entity_configs())
    }
    return builtin_entities.get(name_or_path) or Entity.from_config(
        json.loads(Path(name_or_path).read_text())
    )
