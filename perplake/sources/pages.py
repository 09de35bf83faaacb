"""Readers for landed JSON responses of the form `{"<entity>": [element, ...]}`.

A page is malformed, and yields no records, unless it is complete JSON with an array under its entity's name. Pages
can overlap and contain corrections, so the record for an id is the last element with that id in the highest page.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, json_object_keys, lit, when

from perplake.functions.decoding import (
    AMOUNT,
    HEX,
    INTEGER_TEXT,
    PLAIN_DECIMAL,
    STRING,
    Encoding,
    nest_columns,
    quote_path,
    raw_schema,
    typed_schema,
)
from perplake.operators.versions import get_latest_records
from perplake.sinks.reports import publish_folder
from perplake.sources.feeds import FEED_PAGES
from perplake.sources.stored import read_source_override
from perplake.workspace import materialize

logger = logging.getLogger(__name__)

RECORD_ORDER = ("page_id", "place")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class PageEntity:
    """A paginated entity. `fields` maps each column to its dotted path in an element and its encoding."""

    name: str
    fields: Mapping[str, tuple[str, Encoding]]

    @property
    def element_type(self) -> str:
        return f"struct<{raw_schema(nest_columns({'id': STRING, **dict(self.fields.values())}))}>"

    @property
    def columns(self) -> dict[str, Encoding]:
        return {"id": STRING} | {
            name: encoding for name, (_, encoding) in self.fields.items()
        }

    @property
    def record_schema(self) -> str:
        return f"{typed_schema(self.columns)}, page_id bigint, place int"


_TS_FIELD = {"ts": ("timestamp", INTEGER_TEXT)}
_PROXY_FIELD = {"abstract_account": ("abstractAccount", STRING)}

OLD_TRADES = PageEntity("oldTrades", {**_TS_FIELD, "fees_paid": ("feesPaid", AMOUNT)})
SETTLED_ORDERS = PageEntity(
    "settledOrders", {"account": ("accountId", STRING), **_TS_FIELD}
)
ACCOUNT_TRANSFERS = PageEntity(
    "accountTransfers", {**_PROXY_FIELD, "size": ("size", AMOUNT), **_TS_FIELD}
)
FREE_MARGINS = PageEntity(
    "freeMargins",
    {
        "block": ("block", INTEGER_TEXT),
        **_PROXY_FIELD,
        "free_margin": ("freeMargin", AMOUNT),
    },
)
BALANCES = PageEntity(
    "balances",
    {
        "account": ("account", STRING),
        **_TS_FIELD,
        "symbol": ("synth.symbol", STRING),
        "amount": ("amount", PLAIN_DECIMAL),
    },
)
POOL_PURCHASES = PageEntity(
    "poolPurchases",
    {"purchaser": ("purchaser", STRING), "pool": ("poolAddress", STRING)},
)
POSITION_CALLS = PageEntity(
    "positionCalls", {"market_key": ("marketKey", HEX), "result": ("result", STRING)}
)


def parse_body(body_type: str) -> Column:
    """Parse `body` into a struct of `content` and a `complete` flag, which is true only for complete JSON.

    Spark's parser stops after the first value and ignores trailing content, so the body is parsed inside a wrapper
    object that must have exactly the expected keys. The last key is a random sentinel, so a body can neither inject
    keys nor close the wrapper early.
    """
    sentinel_key = uuid4().hex
    wrapped = concat(
        lit('{"content":'), col("body"), lit(f',"complete":true,"{sentinel_key}":0}}')
    )
    has_expected_keys = json_object_keys(wrapped) == lit(
        ["content", "complete", sentinel_key]
    )
    return from_json(
        when(has_expected_keys, wrapped),
        f"content {body_type}, complete boolean",
        _STRICT_JSON_OPTIONS,
    )


def parse_page_elements(pages: DataFrame, entity: PageEntity) -> DataFrame:
    """Parse pages (`page_id`, `body`) into one typed row per element, with its index in the page as `place`.

    A page without elements yields one row with a null id. A malformed page is flagged as `broken`, and its raw text
    is kept in `broken_body`.
    """
    parsed = pages.withColumn(
        "page", parse_body(f"struct<`{entity.name}` array<{entity.element_type}>>")
    )
    elements = (
        parsed.selectExpr(
            "page_id",
            "body",
            f"if(page.complete, page.content.`{entity.name}`, NULL) AS items",
        )
        .selectExpr(
            "page_id",
            "items",
            "items IS NULL AS broken",
            "if(items IS NULL, body, NULL) AS broken_body",
        )
        .selectExpr(
            "page_id",
            "broken",
            "broken_body",
            "posexplode_outer(items) AS (place, item)",
        )
    )
    field_exprs = (
        f"{encoding.sql(f'item.{quote_path(path)}')} AS `{name}`"
        for name, (path, encoding) in entity.fields.items()
    )
    return elements.selectExpr(
        "item.id AS id", *field_exprs, *RECORD_ORDER, "broken", "broken_body"
    )


def deduplicate_records(elements: DataFrame) -> DataFrame:
    """Return the latest row for each non-null id in the output of `parse_page_elements`."""
    return get_latest_records(
        elements.filter("id IS NOT NULL").drop("broken", "broken_body"),
        ["id"],
        RECORD_ORDER,
    )


def read_entity_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed pages of one entity or list."""
    return FEED_PAGES.raw(spark, data_dir).filter(col("entity") == name)


def read_records(spark: SparkSession, data_dir: str, entity: PageEntity) -> DataFrame:
    """Read the entity's records from the landed pages, or from its source override if one is registered."""
    if (
        override_df := read_source_override(spark, entity.name, entity.columns)
    ) is not None:
        return override_df
    return deduplicate_records(
        parse_page_elements(read_entity_pages(spark, data_dir, entity.name), entity)
    )


def read_records_and_log_malformed(
    spark: SparkSession, data_dir: str, entity: PageEntity
) -> DataFrame:
    """Like `read_records`, but also log the number of malformed pages. The pages are still parsed only once."""
    if (
        override_df := read_source_override(spark, entity.name, entity.columns)
    ) is not None:
        return override_df
    elements = materialize(
        parse_page_elements(read_entity_pages(spark, data_dir, entity.name), entity)
    )
    malformed_count = elements.filter("broken").count()
    logger.log(
        logging.WARNING if malformed_count else logging.INFO,
        "%s: %d broken pages",
        entity.name,
        malformed_count,
    )
    return deduplicate_records(elements)


def read_page_files(
    spark: SparkSession, folder: str, entity: PageEntity, quarantine_dir: str
) -> DataFrame:
    """Read the entity's records from a folder with one response per file, named `<page_id>.json`.

    Malformed pages are written to `quarantine_dir` as Parquet, with their raw text, so that they can be fetched again.
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    pages = files.selectExpr(
        "bigint(substring_index(_metadata.file_name, '.', 1)) AS page_id",
        "value AS body",
    )
    elements = materialize(parse_page_elements(pages, entity))
    malformed_pages = elements.filter("broken").select("page_id", "broken_body")
    publish_folder(spark, quarantine_dir, malformed_pages.write.mode("append").parquet)
    return deduplicate_records(elements).drop("place")
