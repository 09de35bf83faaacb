"""Value encodings used by the exchange's feeds, and the expressions that decode them.

A value that does not match its encoding is malformed (a *bad value*) and decodes to null. Null inputs never count as
bad values.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lower,
    octet_length,
    rpad,
    trim,
    when,
)

MARKET_KEY_BYTES = 32


@dataclass(frozen=True)
class Encoding:
    """A logical type: its raw type, its decoded type, and a decoding SQL template with `$` as the value placeholder."""

    name: str
    raw_type: str
    value_type: str
    template: str = "$"

    @property
    def can_be_bad(self) -> bool:
        return self.template != "$"

    def sql(self, raw_expr: str) -> str:
        """Return the SQL that decodes the SQL expression `raw_expr`."""
        return self.template.replace("$", raw_expr)

    def decode(self, raw_expr: str) -> Column:
        return expr(self.sql(raw_expr))

    def is_bad(self, raw_expr: str) -> Column:
        return expr(f"{raw_expr} IS NOT NULL AND {self.sql(raw_expr)} IS NULL")


def verbatim(data_type: str) -> Encoding:
    """Return a pass-through encoding for values that already have their final type."""
    return Encoding(data_type, data_type, data_type)


def _numeric_encoding(
    name: str, pattern: str, value_type: str, cast_input: str = "$"
) -> Encoding:
    template = rf"CASE WHEN $ RLIKE r'^{pattern}\z' THEN CAST({cast_input} AS {value_type}) END"
    return Encoding(name, "string", value_type, template)


def _fixed_point_encoding(name: str, scale: int, value_type: str) -> Encoding:
    # Appending an exponent preserves all 38 digits, whereas decimal division would keep only six decimal places.
    return _numeric_encoding(
        name, "-?[0-9]{1,38}", value_type, f"concat($, 'E-{scale}')"
    )


STRING = verbatim("string")
BIGINT = verbatim("bigint")
BOOLEAN = verbatim("boolean")
TIMESTAMP = verbatim("timestamp")
AMOUNT = _fixed_point_encoding("amount", 18, "decimal(38,18)")
AMOUNT_AS_DOUBLE = _fixed_point_encoding("amount_as_double", 18, "double")
MICRO_AMOUNT = _fixed_point_encoding("micro_amount", 6, "decimal(38,6)")
INTEGER_TEXT = _numeric_encoding("integer_text", "-?[0-9]{1,18}", "bigint")
PLAIN_DECIMAL = _numeric_encoding(
    "plain_decimal", "-?[0-9]{1,20}([.][0-9]{1,18})?", "decimal(38,18)"
)

# Most hex values are short names padded to 32 bytes. Trimming most of the padding first halves the decoding cost.
_HEX_DIGITS = "substr($, 3, octet_length($) - if(endswith($, repeat('0', 40)), 42, 2))"
HEX = Encoding(
    "hex",
    "string",
    "string",
    "CASE WHEN startswith($, '0x') AND octet_length($) % 2 = 0 "
    f"THEN replace(try_validate_utf8(unhex({_HEX_DIGITS})), char(0), '') END",
)

ENCODINGS = {
    encoding.name: encoding
    for encoding in (
        STRING,
        BIGINT,
        BOOLEAN,
        TIMESTAMP,
        AMOUNT,
        MICRO_AMOUNT,
        INTEGER_TEXT,
        PLAIN_DECIMAL,
        HEX,
    )
}


def raw_schema(columns: Mapping[str, Encoding]) -> str:
    """Return the DDL schema of the columns before decoding."""
    return ", ".join(
        f"`{name}` {encoding.raw_type}" for name, encoding in columns.items()
    )


def typed_schema(columns: Mapping[str, Encoding]) -> str:
    """Return the DDL schema of the columns after decoding."""
    return ", ".join(
        f"`{name}` {encoding.value_type}" for name, encoding in columns.items()
    )


def nest_columns(encodings_by_path: Mapping[str, Encoding]) -> dict[str, Encoding]:
    """Group dotted field paths into top-level columns. Each parent becomes a pass-through struct of raw types."""
    children: dict[str, dict[str, Encoding]] = {}
    for path, encoding in encodings_by_path.items():
        name, _, subpath = path.partition(".")
        children.setdefault(name, {})[subpath] = encoding
    return {
        name: fields.get("") or verbatim(f"struct<{raw_schema(nest_columns(fields))}>")
        for name, fields in children.items()
    }


def quote_path(path: str) -> str:
    """Backtick-quote each segment of a dotted path for use in SQL."""
    return ".".join(f"`{name}`" for name in path.split("."))


def decode_columns(
    raw_df: DataFrame, columns: Mapping[str, Encoding], *extra_exprs: str
) -> DataFrame:
    """Select the given columns, decoded under their original names, followed by the SQL expressions `extra_exprs`."""
    return raw_df.selectExpr(
        *(
            f"{encoding.sql(f'`{name}`')} AS `{name}`"
            for name, encoding in columns.items()
        ),
        *extra_exprs,
    )


def decode_without_inlining(
    raw_df: DataFrame, columns: Mapping[str, Encoding]
) -> DataFrame:
    """Like `decode_columns`, for queries that use every decoded column and also filter or join on them.

    Spark would inline a column's decoding expression into every filter on it; decoding inside a generator prevents
    this. Filters on the pass-through columns are still pushed down to the scan.
    """
    decode_exprs = [
        f"{encoding.sql(f'`{name}`')} AS `{name}`"
        for name, encoding in columns.items()
        if encoding.can_be_bad
    ]
    passthrough_cols = [
        f"`{name}`" for name, encoding in columns.items() if not encoding.can_be_bad
    ]
    decoded_df = (
        raw_df.selectExpr(
            *passthrough_cols, f"inline(array(struct({', '.join(decode_exprs)})))"
        )
        if decode_exprs
        else raw_df
    )
    return decoded_df.selectExpr(*(f"`{name}`" for name in columns))


def decode_with_bad_value_count(
    raw_df: DataFrame, columns: Mapping[str, Encoding], *extra_exprs: str
) -> DataFrame:
    """Like `decode_columns`, but add a `bad_values` column counting the nulls that decoding introduced in each row."""
    null_flags = [
        f"int(`{name}` IS NULL)"
        for name, encoding in columns.items()
        if encoding.can_be_bad
    ]
    null_count_sql = " + ".join(null_flags) or "0"
    decoded_df = decode_columns(
        raw_df, columns, *extra_exprs, f"{null_count_sql} AS raw_nulls"
    )
    return decoded_df.withColumn(
        "bad_values", expr(f"{null_count_sql} - raw_nulls")
    ).drop("raw_nulls")


def market_key_hex(text: str) -> Column:
    """Hex-encode text as the 32-byte market key used by the contracts. Return null if the text is too long."""
    padded = rpad(lower(F.hex(text)), 2 * MARKET_KEY_BYTES, "0")
    return when(octet_length(text) <= MARKET_KEY_BYTES, concat(lit("0x"), padded))


def normalize_address(address: str) -> Column:
    """Trim and lowercase an address so that checksummed and non-checksummed forms compare equal."""
    return lower(trim(address))
