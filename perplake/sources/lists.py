"""Readers for address lists, landed as pages of unquoted CSV text or stored as CSV files."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    trim,
)

from perplake.functions.decoding import (
    AMOUNT,
    INTEGER_TEXT,
    PLAIN_DECIMAL,
    STRING,
    Encoding,
    decode_with_bad_value_count,
    raw_schema,
)
from perplake.sources.pages import read_entity_pages

LIST_ORDER = ("page_id", "line")


@dataclass(frozen=True)
class CsvList:
    """Schema of a paginated CSV list. If `header` is set, every page starts with a header row."""

    name: str
    columns: Mapping[str, Encoding]
    header: bool = False


STAKER_ALLOCATIONS = CsvList("stakers", {"address": STRING, "tokens": AMOUNT})
TRADER_ALLOCATIONS = CsvList("traders", {"address": STRING, "tokens": AMOUNT})
QUEST_LIST = CsvList(
    "questList",
    {
        "account": STRING,
        "volume": PLAIN_DECIMAL,
        "trades": INTEGER_TEXT,
        "liquidations": INTEGER_TEXT,
        "pnl": PLAIN_DECIMAL,
        "pnl_pct": PLAIN_DECIMAL,
    },
    header=True,
)


def parse_list_lines(pages_df: DataFrame, csv_list: CsvList) -> DataFrame:
    """Parse each non-blank line into a typed row, with its `bad_values` count and the `LIST_ORDER` columns."""
    lines_df = pages_df.select(
        "page_id", posexplode(split("body", r"\r?\n")).alias("line", "text")
    )
    data_lines_df = lines_df.filter(
        (col("line") >= int(csv_list.header)) & (trim("text") != "")
    )
    parsed_df = data_lines_df.withColumn(
        "fields", from_csv("text", raw_schema(csv_list.columns), {"quote": ""})
    )
    return decode_with_bad_value_count(
        parsed_df.select(*LIST_ORDER, "fields.*"), csv_list.columns, *LIST_ORDER
    )


def read_list(
    spark: SparkSession, data_dir: str, csv_list: CsvList, csv_uri: str | None = None
) -> DataFrame:
    """Read the list from the CSV file or folder at `csv_uri` if given, otherwise from the landed pages table."""
    if csv_uri is None:
        return parse_list_lines(
            read_entity_pages(spark, data_dir, csv_list.name), csv_list
        )
    raw_df = spark.read.csv(
        csv_uri, raw_schema(csv_list.columns), header=csv_list.header, escape='"'
    )
    split_id = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = raw_df.withColumns(
        {"page_id": split_id, "line": monotonically_increasing_id()}
    )
    return decode_with_bad_value_count(indexed_df, csv_list.columns, *LIST_ORDER)
