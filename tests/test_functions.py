from datetime import date
from decimal import Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from perplake.functions.amounts import negate_amount, net, safe_divide, sum_by_sign
from perplake.functions.decoding import (
    AMOUNT,
    AMOUNT_AS_DOUBLE,
    HEX,
    INTEGER_TEXT,
    MICRO_AMOUNT,
    PLAIN_DECIMAL,
    STRING,
    decode_with_bad_value_count,
    market_key_hex,
)
from perplake.functions.periods import (
    floor_to,
    format_iso_timestamp,
    month_start,
    utc_day,
    week_start,
)
from perplake.functions.trading import floored_return, volume_tier
from tests.builders import (
    EXACT_DECIMAL_CONTEXT,
    to_epoch_seconds,
    make_df,
    hex_of,
    collect_sorted_rows,
)
from tests.odd_exchange import BAD_AMOUNTS, BAD_HEX

DECODING_CASES = {
    AMOUNT: {
        "1234567890123456789012": Decimal("1234.567890123456789012"),
        "-1": Decimal("-1E-18"),
        "9" * 38: Decimal("9" * 20 + "." + "9" * 18),
        "-" + "0" * 38: Decimal(0),
        **dict.fromkeys(BAD_AMOUNTS),
    },
    AMOUNT_AS_DOUBLE: {"-2500000000000000000": -2.5, **dict.fromkeys(BAD_AMOUNTS)},
    MICRO_AMOUNT: {"1500001": Decimal("1.500001"), **dict.fromkeys(BAD_AMOUNTS)},
    INTEGER_TEXT: {
        "-007": -7,
        "9" * 18: 10**18 - 1,
        "1" * 19: None,
        **dict.fromkeys(BAD_AMOUNTS),
    },
    PLAIN_DECIMAL: {
        "-1.25": Decimal("-1.25"),
        "3": Decimal(3),
        **dict.fromkeys(["1.", ".5", "1e3", "0." + "1" * 19]),
    },
    HEX: {
        "0x7345544800000000": "sETH",
        "0x": "",
        "0x41004200": "AB",
        "0x5AC389": "ZÉ",
        hex_of("ends in zero0"): "ends in zero0",
        hex_of("twelve bytes"): "twelve bytes",
        "0x" + "0" * 40: "",
        **dict.fromkeys(BAD_HEX),
    },
}


@pytest.mark.parametrize("encoding", DECODING_CASES, ids=lambda encoding: encoding.name)
def test_valid_values_decode_and_malformed_values_become_null(spark, encoding):
    expected = DECODING_CASES[encoding] | {None: None}
    raw_df = make_df(spark, "raw string", zip(expected))
    decoded_rows = raw_df.select(
        "raw", encoding.decode("raw"), encoding.is_bad("raw")
    ).collect()
    assert {text: value for text, value, _ in decoded_rows} == expected
    assert all(
        is_bad == (text is not None and value is None)
        for text, value, is_bad in decoded_rows
    )


def test_bad_value_count_excludes_nulls(spark):
    raw_df = make_df(
        spark,
        "id string, size string, asset string",
        [("a", "x", "y"), ("b", None, "y"), ("c", "1", None)],
    )
    decoded_df = decode_with_bad_value_count(
        raw_df, {"id": STRING, "size": AMOUNT, "asset": HEX}
    )
    assert collect_sorted_rows(decoded_df, "id", "bad_values") == [
        ("a", 2),
        ("b", 1),
        ("c", 0),
    ]


def test_market_key_hex_encoding_round_trips(spark):
    names_df = make_df(spark, "name string", zip(["", "ZÉFAR", "é" * 16, "é" * 17]))
    round_trip_df = names_df.withColumn("key", market_key_hex("name")).withColumn(
        "back", HEX.decode("key")
    )
    assert collect_sorted_rows(round_trip_df) == [
        *((name, hex_of(name), name) for name in ("", "ZÉFAR", "é" * 16)),
        ("é" * 17, None, None),
    ]


amounts = st.one_of(
    st.integers(-(10**20), 10**20), st.integers(-33 * 10**36, 33 * 10**36)
).map(lambda units: Decimal(units).scaleb(-18, EXACT_DECIMAL_CONTEXT))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(amounts, amounts, amounts), min_size=30, max_size=30))
def test_amount_arithmetic_preserves_full_precision(spark, triples):
    max_amount = Decimal("33333333333333333333.333333333333333333")
    df = make_df(
        spark,
        "a decimal(38,18), b decimal(38,18), c decimal(38,18)",
        [*triples, (max_amount, max_amount, max_amount)],
    )
    with localcontext(EXACT_DECIMAL_CONTEXT):
        for a, b, c, result, negated_a in df.select(
            "*", net("a", "b", less=["c"]), negate_amount("a")
        ).collect():
            assert (result, negated_a) == (a + b - c, -a)


def test_amount_helpers_handle_nulls_empty_input_and_division_by_zero(spark):
    df = make_df(
        spark, "a decimal(38,18)", zip([Decimal(3), Decimal(-1), Decimal(-4), None])
    )
    assert collect_sorted_rows(df.select(net("a", "1"))) == [(None,), (-3,), (0,), (4,)]
    assert collect_sorted_rows(df.agg(*sum_by_sign("a", "up", "down"))) == [(3, 5)]
    assert collect_sorted_rows(df.limit(0).agg(*sum_by_sign("a", "up", "down"))) == [
        (0, 0)
    ]
    assert df.select(safe_divide("a", lit(0))).first()[0] is None


def test_period_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps_df = make_df(
        spark,
        "ts bigint",
        zip([-1, to_epoch_seconds("2023-05-01", -1), to_epoch_seconds("2023-05-01")]),
    )
    periods_df = timestamps_df.select(
        utc_day("ts"),
        week_start("ts"),
        month_start("ts"),
        floor_to("ts", 3600),
        format_iso_timestamp("ts"),
    )
    assert collect_sorted_rows(periods_df) == [
        (
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
            -3600,
            "1969-12-31T23:59:59Z",
        ),
        (
            date(2023, 4, 30),
            date(2023, 4, 24),
            date(2023, 4, 1),
            to_epoch_seconds("2023-05-01", -3600),
            "2023-04-30T23:59:59Z",
        ),
        (
            date(2023, 5, 1),
            date(2023, 5, 1),
            date(2023, 5, 1),
            to_epoch_seconds("2023-05-01"),
            "2023-05-01T00:00:00Z",
        ),
    ]


def test_volume_tier_lower_bounds_are_exclusive(spark):
    volumes_df = make_df(
        spark,
        "volume decimal(38,18)",
        zip(map(Decimal, ["50000", "50000.01", "250000", "250000.01"])),
    )
    assert [row[0] for row in volumes_df.select(volume_tier("volume")).collect()] == [
        "bronze",
        "silver",
        "silver",
        "gold",
    ]


def test_floored_return_applies_minimum_capital(spark):
    pnl_df = make_df(
        spark, "pnl int, capital int", [(50, 100), (50, -100), (360, 1250)]
    )
    assert collect_sorted_rows(
        pnl_df.select(floored_return(col("pnl"), col("capital")))
    ) == [(0.1,), (0.1,), (0.288,)]
