"""Generate a small exchange dataset that frequently hits the edge cases the feeds allow.

All data is synthetic, including the deliberately corrupted values and pages. Low-cardinality accounts, sizes and
timestamps make ties common, and timestamps cluster around the boundaries the jobs depend on. Blocks, timestamps and
owners are not necessarily consistent within an entity.
"""

import json
from random import Random

from perplake.functions.decoding import Encoding
from perplake.sources import feeds
from tests.builders import amount, to_epoch_seconds, hex_of, to_utc_datetime, page

DAYS = (
    "2022-06-01",
    "2022-08-16",
    "2022-08-23",
    "2022-10-31",
    "2022-11-01",
    "2022-11-09",
    "2022-11-16",
)
DAYS += (
    "2022-11-23",
    "2022-11-24",
    "2023-01-30",
    "2023-02-01",
    "2023-02-02",
    "2023-03-03",
    "2023-04-02",
)
OFFSETS = (-1, 0, 0, 1, 60, 61, 1800, 1801, 3600, 3661, 7201, 21600, 21601)
KEY_BLOCKS = (7_289_191, 11_236_395, 23_987_945, 70_000_000, 72_000_000, 96_833_946)
DATED_BLOCKS = {
    "2022-08-16": 15_000_000,
    "2022-08-23": 20_000_000,
    "2022-11-09": 30_000_000,
}
DATED_BLOCKS |= {"2022-11-16": 40_000_000, "2022-11-23": 50_000_000}
HEAD_BLOCK = 97_000_000
MARKED_BLOCKS = (*DATED_BLOCKS.values(), 23_987_945, HEAD_BLOCK)

ACCOUNTS = ("0xa1", "0xA1", "0xb2", "0xc3", "0xd4", "0xe5", "0xf6", " 0xb2", "0xé")
MARKETS = ("0x01", "0x02")
NAMES = ("sAURQ", "sAURQ", "saurq", "CYNEV", "sUSD", "", 'a,"b" `é.', "block")
POOL = "0x07af2d5b73ff8464482f5ff82d737633e73ab8cc"
CHOICES = {
    "account": ACCOUNTS,
    "abstract_account": ACCOUNTS[:4],
    "owner": ACCOUNTS,
    "market": MARKETS,
    "position_id": tuple(f"p{i}" for i in range(12)),
    "account_type": ("cross_margin", "cross_margin", "smart_margin", "Smart_margin"),
    "order_type": ("Market", "Liquidation", "liquidation"),
    "status": ("Pending", "Pending", "Filled", "Filled", "Cancelled", "filled"),
    "feed": ("v2", "v3", "minute", "sided"),
    "bucket": ("daily", "hourly"),
    "market_id": ("0", "0", "00"),
    "period": (86_400, 86_400, 3_600),
}
BAD_AMOUNTS = (
    "",
    "NaN",
    "1e18",
    " 5",
    "5\n",
    "+5",
    "1.0",
    "-",
    "--1",
    "٣",
    "9" * 39,
    "0" * 39,
)
BAD_HEX = (
    "",
    "0x4",
    "41",
    "0X41",
    "0xzz",
    "0xfffe",
    "0xc300a9",
    "0x41\n\n",
    "0x41" + "0" * 41,
)


class _RandomFeedGenerator(Random):
    def maybe(self, value: object, null_probability: float = 0.06) -> object:
        return None if self.random() < null_probability else value

    def ts(self) -> int:
        return to_epoch_seconds(self.choice(DAYS), self.choice(OFFSETS))

    def block(self) -> int:
        return self.choice((*KEY_BLOCKS, *MARKED_BLOCKS)) + self.choice((-1, 0, 1))

    def amount(self, name: str = "") -> str:
        if self.random() < 0.05:
            return self.choice(BAD_AMOUNTS)
        if name.endswith("size"):
            return self.choice(
                (
                    amount(1),
                    amount(-1),
                    amount(1),
                    amount(-1),
                    amount("2.5"),
                    "-0",
                    "007",
                )
            )
        if name.endswith("_ratio"):
            return amount(self.choice(("0.0035", "0.02")))
        if name.endswith("price"):
            return amount(self.choice((0, 90, 99, 100, 100, 110, 33)))
        if name.endswith("volume"):
            return amount(self.choice((0, 99, 250, 50_000, 50_001, 250_000, 900_000)))
        if name == "skew_scale":
            return amount(self.choice((0, 1_000, 1_000, 1_000_000)))
        return self.choice(
            (
                amount(5),
                amount("0.125"),
                str(self.randint(-(10**19), 10**19)),
                str(self.getrandbits(70)),
            )
        )

    def hex(self, name: str = "") -> str:
        if self.random() < 0.05:
            return self.choice(BAD_HEX)
        text = self.choice(
            (*NAMES[:2], *NAMES[:4], "x" * 33) if name == "market_key" else NAMES
        )
        return self.choice(
            (hex_of(text), "0x" + text.encode().hex().upper(), hex_of("\0" + text))
        )

    def value(self, name: str, encoding: Encoding) -> object:
        if name in CHOICES:
            return self.choice(CHOICES[name])
        if encoding.can_be_bad:
            return self.hex(name) if encoding.name == "hex" else self.amount(name)
        if name.endswith("ts"):
            return self.ts()
        values_by_type = {
            "string": "0x99",
            "bigint": self.randint(0, 5),
            "boolean": self.random() < 0.7,
        }
        return values_by_type.get(encoding.raw_type)

    def row(self, columns: dict[str, Encoding], **overrides: object) -> dict:
        return {
            name: self.maybe(self.value(name, encoding))
            for name, encoding in columns.items()
        } | overrides

    def with_copies(self, feed: feeds.Feed, rows: list[dict]) -> list[dict]:
        unique_rows = list(
            {tuple(row[name] for name in feed.identity): row for row in rows}.values()
        )
        rows_with_duplicates = unique_rows + self.choices(
            unique_rows, k=len(unique_rows) // 5
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def events(self, feed: feeds.Feed, num_rows: int, num_ids: int) -> list[dict]:
        rows = [
            self.row(feed.columns, id=f"0x{self.randrange(num_ids):x}", ts=self.ts())
            for _ in range(num_rows)
        ]
        indexing_lags = (0.5, 30, 4_000, 200_000, 1_700_000)
        return self.with_copies(
            feed,
            [
                row
                | {
                    "indexed_at": to_utc_datetime(
                        row["ts"] + self.choice(indexing_lags)
                    )
                }
                for row in rows
            ],
        )

    def versions(self, feed: feeds.Feed, num_rows: int, num_ids: int) -> list[dict]:
        row_overrides = (
            {
                "id": f"p{self.randrange(num_ids)}",
                "block": self.block(),
                "ts": self.ts(),
            }
            for _ in range(num_rows)
        )
        return self.with_copies(
            feed, [self.row(feed.columns, **overrides) for overrides in row_overrides]
        )

    def header(self, block: int, ts: int) -> dict:
        markets = [
            self.row(
                feeds.MARKET_FIELDS,
                fee_rates=self.maybe(self.row(feeds.FEE_RATE_FIELDS)),
            )
            for _ in range(9)
        ]
        return {
            "block": block,
            "ts": ts,
            "markets": self.choice((None, [], *[[*markets, None]] * 6)),
            "globals": self.maybe(self.row(feeds.GLOBAL_FIELDS), 0.5),
            "settings": self.maybe(
                [self.row(feeds.SETTING_FIELDS) for _ in range(6)], 0.5
            ),
        }

    def headers(self) -> list[dict]:
        sampled_blocks = (
            72_000_000,
            72_025_000,
            72_100_000,
            84_900_000,
            85_000_000,
            96_900_000,
            96_975_000,
            HEAD_BLOCK,
        )
        ts_by_block = {
            block: to_epoch_seconds(day) for day, block in DATED_BLOCKS.items()
        }
        ts_by_block |= {block + 1: ts for block, ts in ts_by_block.items()} | {
            block: self.ts() for block in sampled_blocks
        }
        return [self.header(block, ts) for block, ts in ts_by_block.items()]

    def answer(self) -> list | None:
        position = [str(self.randint(0, 9)), "x", self.amount(), self.amount(), None][
            : self.randint(3, 5)
        ]
        extra_amounts = [self.maybe(self.amount()) for _ in range(self.randint(0, 2))]
        items = [
            position,
            *(self.amount() for _ in range(6)),
            self.random() < 0.5,
            extra_amounts,
        ]
        return [self.maybe(item) for item in items[: self.choice((0, 4, 8, 9, 9))]]

    def element(self) -> dict:
        fields = {
            "id": self.choice(
                (
                    f"0x{self.randrange(40):x}",
                    f"{self.randrange(4)},0xa1,0x01",
                    "x,,y,z",
                )
            ),
            "timestamp": self.choice((*[str(self.ts())] * 9, "1.5")),
            "block": str(self.choice(MARKED_BLOCKS)),
            "accountId": self.choice(("1", "01", "1" * 39, "1" * 38 + "2")),
            "amount": self.choice(
                ("12", "-0.000000000000000001", "7.25", "1e3", ".5", "5.")
            ),
            "synth": {"symbol": self.maybe(self.choice(("sUSD", "sUSD", "susd")))},
            "poolAddress": self.choice(
                (
                    POOL,
                    f" {POOL.upper()}",
                    "0x07",
                    "0x07",
                    "0x07",
                    "0x07",
                    "0x07",
                    "0x07",
                )
            ),
            "marketKey": self.hex(),
            "result": self.answer(),
            **{
                name: self.choice(ACCOUNTS)
                for name in ("account", "abstractAccount", "purchaser")
            },
            **{name: self.amount() for name in ("feesPaid", "size", "freeMargin")},
        }
        return {
            name: self.maybe(value)
            for name, value in fields.items()
            if self.random() > 0.04
        }

    def json_bodies(self, entity: str) -> list[str | None]:
        def make_body(**json_kwargs: int) -> str:
            return json.dumps(
                {"meta": {"n": 1}, entity: [self.element() for _ in range(10)]},
                **json_kwargs,
            )

        malformed_bodies = [
            None,
            "",
            "<html>",
            make_body()[:-1],
            make_body()[:200],
            make_body() + "x",
            make_body() * 2,
            f"[{make_body()}]",
        ]
        malformed_bodies += [
            json.dumps({entity: non_array}) for non_array in (None, "[]", {"id": "0x1"})
        ] + ['{"errors": []}']
        return [
            make_body(),
            make_body(),
            f" {make_body(indent=1)}\n",
            json.dumps({entity: []}),
            *malformed_bodies,
        ]

    def csv_bodies(self, header: list[str], num_value_columns: int) -> list[str | None]:
        def make_line() -> str:
            values = [
                self.choice(("12", "3", "1.5", "", "x", " 4"))
                for _ in range(
                    self.randint(num_value_columns - 1, num_value_columns + 1)
                )
            ]
            return ",".join(
                [
                    self.choice((*ACCOUNTS[1:3], "0XB2 ", "0xnew", '"0xa1"', "", " ")),
                    *values,
                ]
            )

        return [
            None,
            "",
            *(
                newline.join(
                    [*header, make_line(), "", make_line(), make_line(), make_line()]
                )
                + newline
                for newline in ("\n", "\r\n")
            ),
        ]

    def pages(self) -> list[dict]:
        entities = (
            "oldTrades",
            "settledOrders",
            "accountTransfers",
            "freeMargins",
            "balances",
            "poolPurchases",
        )
        bodies = {
            entity: self.json_bodies(entity)
            for entity in (*entities, "positionCalls", "unheardOf")
        }
        bodies |= {"stakers": self.csv_bodies([], 1), "traders": self.csv_bodies([], 1)}
        bodies["questList"] = self.csv_bodies(
            ["account,volume,trades,liquidations,pnl,pnl_pct"], 5
        )
        raw_pages = [
            (entity, body)
            for entity, entity_bodies in bodies.items()
            for body in entity_bodies
        ]
        self.shuffle(raw_pages)
        return [
            page(page_number, *raw_page) | {"fetched_at": to_utc_datetime(self.ts())}
            for page_number, raw_page in enumerate(raw_pages)
        ]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate raw rows for every feed, keyed by feed name."""
    generator = _RandomFeedGenerator(seed)
    position_details = [
        generator.row(
            feeds.POSITION_DETAILS.columns, block=block, market=market, account=account
        )
        | {"pos": generator.maybe(generator.row(feeds.POSITION_FIELDS))}
        for block in MARKED_BLOCKS
        for market in MARKETS
        for account in generator.sample(ACCOUNTS, 8)
    ]
    aggregate_stats = [
        generator.row(
            feeds.AGGREGATE_STATS.columns,
            id=str(i),
            feed=generator.choice(CHOICES["feed"]),
        )
        | {
            "ts": generator.choice(
                (to_epoch_seconds(generator.choice(DAYS)), generator.ts())
            ),
            "asset": generator.choice(("0x", "0x00", generator.hex())),
        }
        for i in range(200)
    ]
    account_owners = [
        generator.row(feeds.ACCOUNT_OWNERS.columns, id=account)
        for account in ACCOUNTS[:6]
    ]
    return {
        "trades": generator.events(feeds.TRADES, 500, 2_000),
        "transfers": generator.events(feeds.TRANSFERS, 300, 2_000),
        "futures_orders": generator.events(feeds.ORDERS, 300, 120),
        "funding_rates": generator.events(feeds.FUNDING_RATES, 150, 2_000),
        "position_versions": generator.versions(feeds.POSITION_VERSIONS, 150, 30),
        "stat_versions": generator.versions(feeds.STAT_VERSIONS, 120, 14),
        "margin_versions": generator.versions(feeds.MARGIN_VERSIONS, 150, 20),
        "account_owners": generator.with_copies(feeds.ACCOUNT_OWNERS, account_owners),
        "position_details": generator.with_copies(
            feeds.POSITION_DETAILS, position_details
        ),
        "aggregate_stats": generator.with_copies(
            feeds.AGGREGATE_STATS, aggregate_stats
        ),
        "chain_blocks": generator.headers(),
        "feed_pages": generator.pages(),
    }
