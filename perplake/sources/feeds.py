"""Definitions of the exchange's raw feeds: columns, value encodings and deduplication keys.

Each feed is stored in the data directory as `<name>.parquet`, either a single file or a folder of files. When a stored
table overrides a feed, events and latest versions are read from that table; raw rows and version history never are.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from perplake.functions.decoding import (
    AMOUNT,
    BIGINT,
    BOOLEAN,
    HEX,
    MICRO_AMOUNT,
    STRING,
    TIMESTAMP,
    Encoding,
    decode_without_inlining,
    raw_schema,
    verbatim,
)
from perplake.operators.versions import get_latest_records
from perplake.sources.stored import read_source_override


@dataclass(frozen=True)
class Feed:
    """A raw table. Rows with the same `key` and `version` are duplicates; without `version`, records are immutable."""

    name: str
    columns: Mapping[str, Encoding]
    key: tuple[str, ...] = ("id",)
    version: str | None = None

    @property
    def schema(self) -> str:
        return raw_schema(self.columns)

    @property
    def identity(self) -> tuple[str, ...]:
        return (*self.key, self.version) if self.version else self.key

    def encoded_as(self, encoding: Encoding) -> list[str]:
        return [
            name
            for name, column_encoding in self.columns.items()
            if column_encoding == encoding
        ]

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the landed rows without decoding or deduplicating them."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream raw rows from files arriving in the feed's folder or its subfolders."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(self.path(data_dir))

    def only(self, *columns: str, **read_as: Encoding) -> "Feed":
        """Project the feed to its key, version and the given columns. `read_as` selects columns with other encodings."""
        if not columns and not read_as:
            return self
        return replace(
            self,
            columns={name: self.columns[name] for name in (*self.identity, *columns)}
            | read_as,
        )

    def decode(self, raw_df: DataFrame) -> DataFrame:
        return decode_without_inlining(raw_df, self.columns)

    def scan(
        self, spark: SparkSession, data_dir: str, *columns: str, **read_as: Encoding
    ) -> DataFrame:
        """Read decoded rows without deduplicating, which saves a shuffle for jobs unaffected by duplicates."""
        projected_feed = self.only(*columns, **read_as)
        if (
            not self.version
            and (
                override_df := read_source_override(
                    spark, self.name, projected_feed.columns
                )
            )
            is not None
        ):
            return override_df
        return projected_feed.decode(self.raw(spark, data_dir))

    def read(
        self, spark: SparkSession, data_dir: str, *columns: str, **read_as: Encoding
    ) -> DataFrame:
        """Read the latest decoded record for each key. Only the selected columns are read and shuffled."""
        if (
            override_df := read_source_override(
                spark, self.name, self.only(*columns, **read_as).columns
            )
        ) is not None:
            return override_df
        df = self.scan(spark, data_dir, *columns, **read_as)
        return (
            get_latest_records(df, self.key, [self.version])
            if self.version
            else df.distinct()
        )


def _fields_of_type(encoding: Encoding, names: str) -> dict[str, Encoding]:
    return dict.fromkeys(names.split(), encoding)


def _struct_encoding(fields: Mapping[str, Encoding]) -> Encoding:
    return verbatim(f"struct<{raw_schema(fields)}>")


def _struct_array_encoding(fields: Mapping[str, Encoding]) -> Encoding:
    return verbatim(f"array<struct<{raw_schema(fields)}>>")


TRADES = Feed(
    "trades",
    {
        "id": STRING,
        "account": STRING,
        "abstract_account": STRING,
        "account_type": STRING,
        "ts": BIGINT,
        "asset": HEX,
        "market_key": HEX,
        "order_type": STRING,
        "price": AMOUNT,
        "margin": AMOUNT,
        "position_id": STRING,
        "fees_paid": AMOUNT,
        "pnl": AMOUNT,
        "size": AMOUNT,
        "position_size": AMOUNT,
        "position_closed": BOOLEAN,
        "tracking_code": HEX,
        "indexed_at": TIMESTAMP,
    },
)

TRANSFERS = Feed(
    "transfers",
    {
        "id": STRING,
        "account": STRING,
        "ts": BIGINT,
        "asset": HEX,
        "size": AMOUNT,
        "market": STRING,
        "tx_hash": STRING,
        "indexed_at": TIMESTAMP,
    },
)

ORDERS = Feed(
    "futures_orders",
    {
        "id": STRING,
        "size": AMOUNT,
        "market_key": HEX,
        "account": STRING,
        "txn_hash": STRING,
        "abstract_account": STRING,
        "order_id": BIGINT,
        "target_price": AMOUNT,
        "margin_delta": AMOUNT,
        "ts": BIGINT,
        "order_type": STRING,
        "status": STRING,
        "keeper": STRING,
        "indexed_at": TIMESTAMP,
    },
    version="indexed_at",
)

FUNDING_RATES = Feed(
    "funding_rates",
    {
        "id": STRING,
        "ts": BIGINT,
        "asset": HEX,
        "market_key": HEX,
        "funding": AMOUNT,
        "funding_rate": AMOUNT,
        "sequence_length": BIGINT,
        "indexed_at": TIMESTAMP,
    },
)

POSITION_VERSIONS = Feed(
    "position_versions",
    {
        "id": STRING,
        "block": BIGINT,
        "account": STRING,
        "abstract_account": STRING,
        "account_type": STRING,
        "market": STRING,
        "asset": HEX,
        "initial_margin": AMOUNT,
        "size": AMOUNT,
        "entry_price": AMOUNT,
        "avg_entry_price": AMOUNT,
        "last_price": AMOUNT,
        "exit_price": AMOUNT,
        "pnl": AMOUNT,
        "pnl_with_fees_paid": AMOUNT,
        "ts": BIGINT,
        "open_ts": BIGINT,
        "close_ts": BIGINT,
        "fees_paid": AMOUNT,
        "net_funding": AMOUNT,
        "is_liquidated": BOOLEAN,
        "is_open": BOOLEAN,
        "margin": AMOUNT,
        "net_transfers": AMOUNT,
        "total_deposits": AMOUNT,
        "total_volume": AMOUNT,
        "last_tx_hash": STRING,
    },
    version="block",
)

STAT_VERSIONS = Feed(
    "stat_versions",
    {
        "id": STRING,
        "block": BIGINT,
        "account": STRING,
        "total_trades": BIGINT,
        "total_volume": AMOUNT,
        "cross_margin_volume": AMOUNT,
        "fees_paid": AMOUNT,
        "pnl": AMOUNT,
        "pnl_with_fees_paid": AMOUNT,
        "liquidations": BIGINT,
    },
    version="block",
)

MARGIN_VERSIONS = Feed(
    "margin_versions",
    _fields_of_type(STRING, "id account market")
    | {"asset": HEX}
    | _fields_of_type(BIGINT, "block ts")
    | _fields_of_type(AMOUNT, "margin deposits withdrawals"),
    version="block",
)

ACCOUNT_OWNERS = Feed("account_owners", _fields_of_type(STRING, "id owner"))

ACCOUNT_REVIEWS = Feed(
    "account_reviews",
    _fields_of_type(BIGINT, "review_id ts")
    | _fields_of_type(STRING, "account verdict"),
    key=("review_id",),
)

POSITION_FIELDS = _fields_of_type(BIGINT, "id last_funding_index") | _fields_of_type(
    AMOUNT, "margin last_price size"
)

POSITION_DETAILS = Feed(
    "position_details",
    {
        "block": BIGINT,
        "market": STRING,
        "account": STRING,
        "market_key": HEX,
        "pos": _struct_encoding(POSITION_FIELDS),
    }
    | _fields_of_type(
        AMOUNT,
        "notional_value profit_loss accrued_funding remaining_margin accessible_margin liquidation_price",
    )
    | {"can_liquidate": BOOLEAN},
    key=("block", "market", "account"),
)

FEED_PAGES = Feed(
    "feed_pages",
    {"page_id": BIGINT, "entity": STRING, "fetched_at": TIMESTAMP, "body": STRING},
    key=("page_id",),
)

AGGREGATE_STATS = Feed(
    "aggregate_stats",
    _fields_of_type(STRING, "id feed bucket market_id")
    | {"asset": HEX}
    | _fields_of_type(BIGINT, "ts period trades traders")
    | _fields_of_type(AMOUNT, "volume fees_protocol fees_frontend")
    | _fields_of_type(MICRO_AMOUNT, "long_notional short_notional"),
)

MARKET_FIELDS = (
    {"market": STRING}
    | _fields_of_type(HEX, "asset market_key")
    | _fields_of_type(AMOUNT, "max_leverage price market_size market_skew market_debt")
    | _fields_of_type(AMOUNT, "current_funding_rate current_funding_velocity")
)
FEE_RATE_FIELDS = _fields_of_type(
    AMOUNT,
    "taker_fee maker_fee taker_fee_delayed_order maker_fee_delayed_order "
    "taker_fee_offchain_delayed_order maker_fee_offchain_delayed_order override_commit_fee",
)
GLOBAL_FIELDS = _fields_of_type(
    AMOUNT,
    "min_initial_margin liquidation_fee_ratio liquidation_buffer_ratio min_keeper_fee max_keeper_fee",
)
SETTING_FIELDS = {"market_key": HEX} | _fields_of_type(
    AMOUNT,
    "min_keeper_fee max_keeper_fee liquidation_buffer_ratio liquidation_fee_ratio "
    "skew_scale liquidation_premium_multiplier",
)

CHAIN_BLOCKS = Feed(
    "chain_blocks",
    {
        "block": BIGINT,
        "ts": BIGINT,
        "markets": _struct_array_encoding(
            MARKET_FIELDS | {"fee_rates": _struct_encoding(FEE_RATE_FIELDS)}
        ),
        "globals": _struct_encoding(GLOBAL_FIELDS),
        "settings": _struct_array_encoding(SETTING_FIELDS),
    },
    key=("block",),
)

ENTITY_FEEDS = (
    TRADES,
    TRANSFERS,
    ORDERS,
    FUNDING_RATES,
    POSITION_VERSIONS,
    STAT_VERSIONS,
)
