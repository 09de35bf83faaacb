"""Test helpers for building small raw feeds and reading job output."""

import csv
import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Context, Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perplake.functions.periods import start_of_day_ts
from perplake.sinks.files import SharedPath
from perplake.sources import feeds

ALL_FEEDS = {
    feed.name: feed for feed in vars(feeds).values() if isinstance(feed, feeds.Feed)
}
EXACT_DECIMAL_CONTEXT = Context(prec=80)


def amount(value: int | str | Decimal) -> str:
    """Encode a number in the raw feed format: an integer string scaled by 10^18."""
    return str(int(Decimal(value).scaleb(18, EXACT_DECIMAL_CONTEXT)))


def hex_of(text: str) -> str:
    return "0x" + text.encode().hex().ljust(64, "0")


def to_epoch_seconds(day: str, seconds: int = 0) -> int:
    return start_of_day_ts(date.fromisoformat(day)) + seconds


def to_utc_datetime(ts: float) -> datetime:
    return datetime.fromtimestamp(ts, UTC)


def encode_row(**values: object) -> dict:
    """Build a raw row, encoding numbers in amount columns and plain strings in hex columns in the feed format."""
    nested_fields = (
        feeds.MARKET_FIELDS,
        feeds.FEE_RATE_FIELDS,
        feeds.GLOBAL_FIELDS,
        feeds.SETTING_FIELDS,
    )
    encodings = {
        n: e.name
        for columns in (*(f.columns for f in ALL_FEEDS.values()), *nested_fields)
        for n, e in columns.items()
    }

    def encode_value(name: str, value: object) -> object:
        if encodings.get(name) == "amount" and isinstance(value, int | Decimal):
            return amount(value)
        if (
            encodings.get(name) == "hex"
            and isinstance(value, str)
            and not value.startswith("0x")
        ):
            return hex_of(value)
        return value

    return {name: encode_value(name, value) for name, value in values.items()}


def make_event(
    id: str, ts: int, indexed: float | None = None, **values: object
) -> dict:
    """Build a raw event row. The `indexed` timestamp defaults to `ts`."""
    return encode_row(
        id=id,
        ts=ts,
        indexed_at=to_utc_datetime(ts if indexed is None else indexed),
        **values,
    )


def page(page_id: int, entity: str, content: str | list | None) -> dict:
    body = json.dumps({entity: content}) if isinstance(content, list) else content
    return {
        "page_id": page_id,
        "entity": entity,
        "fetched_at": to_utc_datetime(page_id),
        "body": body,
    }


def write_rows(feed_name: str, rows: Iterable[Mapping], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(ALL_FEEDS[feed_name].schema))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_feeds(folder: Path, **rows: Iterable[Mapping]) -> str:
    assert rows.keys() <= ALL_FEEDS.keys()
    for name in ALL_FEEDS:
        write_rows(name, rows.get(name, ()), folder / f"{name}.parquet")
    return str(folder)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def stopping_at(change: int) -> Iterator[None]:
    """Interrupt the `with` block just before it publishes table commit number `change` (1-based)."""
    original_write_text = SharedPath.write_text
    call_counter = count(1)

    def write_or_interrupt(*args, **kwargs):
        if next(call_counter) == change:
            raise InterruptedError
        original_write_text(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "write_text", write_or_interrupt)
        yield


def read_csv_report(folder: Path) -> list[dict]:
    return [
        row
        for part in sorted(folder.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def read_json_report(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()
    ]
