"""Small test corpora. All text is synthetic, including the toxic language, secrets and unusual characters."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vo",
    "é",
    "ni",
    "dor",
    "pe",
    "ßa",
    "qui",
    "zu",
)
# Names that collide with the jobs' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "document",
        "digest",
        "first",
        "count",
        "block",
        "part",
        "lines",
        "matches",
        "score",
        "kept",
        "shard",
        "toxic",
    ),
    *(
        "fingerprint",
        "payload",
        "first_id",
        "_lookup_key",
        "_SALT",
        "_doomed",
        "_words",
        "_arc",
        "_matches",
        "a.b",
    ),
    *("_document", "_is_first", "_removed"),
)

type Document = tuple[int | None, str | None]


def word(rng: Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 2, 3, 4))))


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(word(rng) for _ in range(num_words))


def make_edge_case_documents(long_words: int = 30_000) -> list[Document]:
    """Build documents with null, empty, blank, non-ASCII and very long text, and null, duplicate, negative and huge IDs."""
    rng = Random(7)
    duplicate_row_text = generate_text(rng, 60)
    shared_text = generate_text(rng, 60)
    return [
        (9_001, None),
        (9_002, ""),
        (9_003, " \t\r\n\x0b\x0c\n"),
        (9_004, "one"),
        (
            9_005,
            "Ünï \0 çödé   \U0001f600 İSTANBUL 漢字\x1c\x85 <|endoftext|> it's  \n\n  <|endoftext|>",
        ),
        (9_006, "\n".join(generate_text(rng, 20) for _ in range(long_words // 20))),
        (9_007, "x" * 5_000),
        *[(9_008, duplicate_row_text)] * 3,
        (9_009, generate_text(rng, 40)),
        (9_009, generate_text(rng, 45)),
        (None, shared_text),
        (None, generate_text(rng, 30)),
        (None, None),
        (-5, shared_text),
        (2**62, shared_text),
    ]


def make_documents_df(
    spark: SparkSession, documents: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that test for name collisions."""
    df = make_df(spark, "doc_id bigint, text string", documents).repartition(partitions)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
