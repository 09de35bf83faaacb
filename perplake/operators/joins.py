"""Time-range, lookup, proxy-owner and null-safe joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from perplake.functions.periods import floor_to
from perplake.workspace import materialize

SALT_BUCKETS = 1_024
TILE_ROWS = 1_000
MAX_BROADCAST_BYTES = 128 * 2**20
MAX_LOOKUP_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 64
# With 64-bit words, the Bloom filter's false positive rate is about 1% at 4 keys per word and about 50% at 32.
BLOOM_BITS_PER_KEY = 3
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 32
MAX_FILTER_WORDS = MAX_BROADCAST_BYTES // ROW_OVERHEAD_BYTES


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for prefix_length in count(1)
        if (name := "_" * prefix_length + base_name) not in existing_names
    )


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the broadcast size of the given columns, in bytes per row."""
    return (
        octet_length(concat_ws("", *(col(name).cast("string") for name in columns)))
        + ROW_OVERHEAD_BYTES
    )


def _fits_in_broadcast(rows: DataFrame, max_bytes: int) -> bool:
    return (
        rows.agg(F.sum(estimate_row_bytes(rows.columns))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to `rows` if their estimated size is at most `max_bytes`; otherwise return them unchanged.

    Adaptive query execution makes the same decision, but only after it has started shuffling the other side.
    """
    return broadcast(rows) if _fits_in_broadcast(rows, max_bytes) else rows


def salted_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join `lookup_df`, which has one row per key, to `rows` whose join keys may be skewed.

    Each key's rows are spread over up to `SALT_BUCKETS` tasks by the hash of `spread_by`. Its lookup row is replicated
    only for the salt values that occur, so the many low-volume keys cost little more than in a plain join.
    """
    salt_col = unique_column_name(rows, "salt")
    salted_df = rows.withColumn(salt_col, pmod(xxhash64(*spread_by), SALT_BUCKETS))
    salted_lookup_df = (
        salted_df.select(*keys, salt_col).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, salt_col], "left").drop(salt_col)


def _shuffled_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    return (
        salted_lookup_join(rows, lookup_df, keys, spread_by)
        if spread_by
        else rows.join(lookup_df, list(keys), "left")
    )


def adaptive_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join `lookup_df` with a broadcast join if it is small, and with a shuffle join otherwise.

    `lookup_df` should be cheap to read twice. Pass `spread_by` if the join keys of `rows` may be skewed; the shuffle is
    then salted as in `salted_lookup_join`.
    """
    if _fits_in_broadcast(lookup_df, MAX_LOOKUP_BYTES):
        return rows.join(broadcast(lookup_df), list(keys), "left")
    return _shuffled_lookup(rows, lookup_df, keys, spread_by)


def _bloom_word_and_mask(keys: StructType, words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the bitmask it sets in that word."""
    key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in keys))
    bit_positions = (
        pmod(F.hash(key_hash, lit(seed)), 64) for seed in range(BLOOM_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return pmod(key_hash, words), reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _split_by_bloom_filter(
    rows: DataFrame, lookup_keys_df: DataFrame, words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may be in `lookup_keys_df` and those whose key definitely is not."""
    # Equal keys only hash equally if their types match. A union yields the common type that a join would compare.
    word_index, mask = _bloom_word_and_mask(
        rows.select(*lookup_keys_df.columns).union(lookup_keys_df).schema, words
    )
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    bloom_df = materialize(
        lookup_keys_df.groupBy(word_index.alias(word_col)).agg(
            bit_or(mask).alias(bits_col)
        )
    )
    joined_df = rows.join(broadcast(bloom_df), word_index == col(word_col), "left")
    may_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(may_match).drop(word_col, bits_col), joined_df.filter(
        ~may_match
    ).drop(word_col, bits_col)


def bloom_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join like `adaptive_lookup_join`, for large `rows` that are cheap to reread and mostly have no match.

    If the lookup is too large to broadcast, a Bloom filter of its keys (at most `MAX_FILTER_WORDS` words) is broadcast
    instead, and only the rows that pass it are shuffled. If there are too many keys for that, all rows are shuffled.
    """
    if _fits_in_broadcast(lookup_df, MAX_LOOKUP_BYTES):
        return rows.join(broadcast(lookup_df), list(keys), "left")
    key_count = lookup_df.count()
    if key_count > MAX_KEYS_PER_WORD * MAX_FILTER_WORDS:
        return _shuffled_lookup(rows, lookup_df, keys, spread_by)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        rows,
        lookup_df.select(*keys),
        min(key_count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS),
    )
    return union_by_name(
        [_shuffled_lookup(candidates_df, lookup_df, keys, spread_by), unmatched_df]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join on `keys`, treating null keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _assign_time_buckets(
    left: DataFrame, right: DataFrame, time_cols: tuple[str, str], band: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Add a `_slot` time bucket as wide as the band: one per right row, and the one or two a left row can match."""
    (left_ts, right_ts), width = time_cols, band[1] - band[0] + 1
    first_bucket, last_bucket = (
        floor_to(f"{left_ts} + {offset}", width) for offset in band
    )
    bucketed_left_df = left.withColumn(
        "_slot", explode(sequence(first_bucket, last_bucket, lit(width)))
    )
    return bucketed_left_df, right.withColumn("_slot", floor_to(right_ts, width))


def _join_in_band(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    band: tuple[int, int],
    how: str,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    conditions.append((col(time_cols[1]) - col(time_cols[0])).between(*band))
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _replicate_to_tiles(
    rows: DataFrame, group: Sequence[str], own: str, other: str
) -> DataFrame:
    """Hash each row to one salt value of its `own` side, and replicate it for every salt value of the `other` side."""
    tiled_df = rows.withColumn(own, pmod(xxhash64(*rows.columns), col(own)))
    tiled_df = tiled_df.withColumn(other, explode(sequence(lit(0), col(other) - 1)))
    # Tiles are small before the join and large after it, so adaptive execution must not coalesce their partitions.
    return tiled_df.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *group,
        "_left",
        "_right",
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    band: tuple[int, int],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join rows with equal non-null `keys` whose right time minus left time lies within `band`, inclusive.

    `time_cols` names the time column of each side. Time buckets as wide as the band are part of the join key, so a hot
    key is spread over tasks and each row is compared with at most two buckets. If a key and bucket has more than
    `tile_rows` rows on either side, its join is split across tasks into tiles of about that many rows per side, without
    losing any pairs. Both sides are read more than once.
    """
    bucketed_dfs = _assign_time_buckets(left, right, time_cols, band)
    group = [*keys, "_slot"]
    salt_cols = ("_left", "_right")
    tagged_df = union_by_name(
        df.select(*group, lit(1).alias(name))
        for df, name in zip(bucketed_dfs, salt_cols, strict=True)
    )
    salt_counts_df = tagged_df.groupBy(*group).agg(
        *(ceil(F.count(name) / tile_rows).alias(name) for name in salt_cols)
    )
    skewed_keys_df = materialize(salt_counts_df.filter("_left * _right > 1"))
    columns = [*left.columns, *right.drop(*keys).columns]
    if skewed_keys_df.isEmpty():
        return _join_in_band(*bucketed_dfs, group, time_cols, band, "inner").select(
            *columns
        )

    left, right = (
        adaptive_lookup_join(df, skewed_keys_df, group, spread_by=df.columns)
        for df in bucketed_dfs
    )
    unskewed_dfs = (df.filter("_left IS NULL").drop(*salt_cols) for df in (left, right))
    tiled_dfs = (
        _replicate_to_tiles(
            left.filter("_left > 0"), group, own="_left", other="_right"
        ),
        _replicate_to_tiles(
            right.filter("_right > 0"), group, own="_right", other="_left"
        ),
    )
    pairs_df = _join_in_band(*unskewed_dfs, group, time_cols, band, "inner").select(
        *columns
    )
    return pairs_df.union(
        _join_in_band(
            *tiled_dfs, [*group, *salt_cols], time_cols, band, "inner"
        ).select(*columns)
    )


def band_semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    differing_col: str,
    time_col: str = "ts",
) -> DataFrame:
    """Return the distinct left rows that match a right row on `keys` within `tolerance`, but not on `differing_col`.

    No row pairs are produced. The right side is aggregated to the min and max of `differing_col` per key and second;
    if any value differs, one of those does. This bounds the candidates per left row however skewed its key is.
    """
    min_max_aggs = (
        F.min(differing_col).alias("_lowest"),
        F.max(differing_col).alias("_highest"),
    )
    per_second_df = right.groupBy(*keys, col(time_col).alias("_second")).agg(
        *min_max_aggs
    )
    bucketed_left_df, bucketed_right_df = _assign_time_buckets(
        left, per_second_df, (time_col, "_second"), (-tolerance, tolerance)
    )
    aliases = {key: f"_right_{key}" for key in (*keys, "_slot")}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    conditions.append(F.abs(col("_second") - col(time_col)) <= tolerance)
    conditions.append(
        (col(differing_col) != col("_lowest")) | (col(differing_col) != col("_highest"))
    )
    return (
        bucketed_left_df.join(
            bucketed_right_df.withColumnsRenamed(aliases), conditions, "left_semi"
        )
        .drop("_slot")
        .distinct()
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    tolerance: int,
    ids: tuple[str, str],
) -> DataFrame:
    """Join each left row to the right row with equal `keys` nearest in time, or nulls if none is within `tolerance`.

    `ids` names the unique column of each side; ties go to the lowest right id. The right side is first deduplicated to
    one row per key and second, which bounds the candidates per left row.
    """
    (left_ts, right_ts), (left_id, right_id) = time_cols, ids
    payload_cols = [
        name for name in right.columns if name not in (*keys, right_ts, right_id)
    ]
    per_second_df = right.groupBy(*keys, right_ts).agg(
        F.min(struct(right_id, *payload_cols)).alias("_partner")
    )
    band = (-tolerance, tolerance)
    candidates_df = _join_in_band(
        *_assign_time_buckets(left, per_second_df, time_cols, band),
        [*keys, "_slot"],
        time_cols,
        band,
        "left",
    )
    distance = coalesce(F.abs(col(right_ts) - col(left_ts)), lit(tolerance + 1))
    row = struct(*left.columns, right_ts, "_partner.*")
    nearest_df = candidates_df.groupBy(left_id).agg(
        min_by(row, struct(distance, f"_partner.{right_id}")).alias("_row")
    )
    return nearest_df.select("_row.*")


def resolve_owner(
    rows: DataFrame, owners_df: DataFrame, holder: str = "account"
) -> DataFrame:
    """Replace each proxy in the `holder` column with its direct owner, leaving other holders unchanged."""
    return _join_owners(rows, owners_df, holder, "left")


def resolve_owner_or_drop(
    rows: DataFrame, owners_df: DataFrame, holder: str = "account"
) -> DataFrame:
    """Replace each proxy in the `holder` column with its owner, and drop the rows of other holders."""
    return _join_owners(rows, owners_df, holder, "inner")


def _join_owners(
    rows: DataFrame, owners_df: DataFrame, holder: str, how: str
) -> DataFrame:
    proxies_df = owners_df.filter("owner IS NOT NULL").selectExpr(
        f"id AS {holder}", "owner AS _owner"
    )
    return (
        rows.join(proxies_df, holder, how)
        .withColumn(holder, coalesce("_owner", holder))
        .drop("_owner")
    )
