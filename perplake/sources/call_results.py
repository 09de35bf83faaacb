"""Decode contract call results, which arrive as nested positional JSON arrays, into named and typed columns."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_parse_json

from perplake.functions.decoding import AMOUNT, BOOLEAN, INTEGER_TEXT, Encoding
from perplake.sources.pages import POSITION_CALLS, read_records
from perplake.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ListOf:
    """A variable-length array with elements of type `kind`."""

    kind: "Kind"


@dataclass(frozen=True)
class ResultField:
    """A positional field of a call result. The name defaults to `field_<index>`; an `optional` field may be absent."""

    name: str | None
    kind: "Kind"
    optional: bool = False


Kind = Encoding | ListOf | Sequence[ResultField]

# Schema of a market contract's position call result, in positional order.
POSITION_RESULT_FIELDS = (
    ResultField(
        "pos",
        (
            ResultField("id", INTEGER_TEXT),
            ResultField("last_funding_index", INTEGER_TEXT),
            ResultField("margin", AMOUNT),
            ResultField("last_price", AMOUNT),
            ResultField("size", AMOUNT),
        ),
    ),
    ResultField("notional_value", AMOUNT),
    ResultField("profit_loss", AMOUNT),
    ResultField("accrued_funding", AMOUNT),
    ResultField("remaining_margin", AMOUNT),
    ResultField("accessible_margin", AMOUNT),
    ResultField("liquidation_price", AMOUNT),
    ResultField("can_liquidate", BOOLEAN),
    ResultField(None, ListOf(AMOUNT), optional=True),
)


def _build_field_exprs(
    result_fields: Sequence[ResultField], variant_col: str, path: str
) -> dict[str, str]:
    return {
        field.name
        or f"field_{index}": _build_decode_expr(
            field.kind, variant_col, f"{path}[{index}]"
        )
        for index, field in enumerate(result_fields)
    }


def _build_decode_expr(field_type: Kind, variant_col: str, path: str) -> str:
    """Build SQL that decodes the value at `path` in `variant_col`, yielding null if it is missing, null or invalid."""
    if isinstance(field_type, Encoding):
        return field_type.sql(
            f"try_variant_get({variant_col}, '{path}', '{field_type.raw_type}')"
        )
    array_expr = f"try_variant_get({variant_col}, '{path}', 'array<variant>')"
    if isinstance(field_type, ListOf):
        return f"transform({array_expr}, {variant_col}_item -> {_build_decode_expr(field_type.kind, f'{variant_col}_item', '$')})"
    fields_sql = ", ".join(
        f"{expr} AS `{name}`"
        for name, expr in _build_field_exprs(field_type, variant_col, path).items()
    )
    return f"CASE WHEN {array_expr} IS NOT NULL THEN struct({fields_sql}) END"


def decode_call_results(
    calls_df: DataFrame, result_fields: Sequence[ResultField]
) -> DataFrame:
    """Replace the JSON string column `result` with one typed column per entry in `result_fields`.

    The `incomplete` column flags results that are null or end before the last required field.
    """
    min_length = max(
        (
            index
            for index, field in enumerate(result_fields, start=1)
            if not field.optional
        ),
        default=0,
    )
    length_expr = (
        "coalesce(array_size(try_variant_get(answer, '$', 'array<variant>')), -1)"
    )
    field_exprs = (
        f"{expr} AS `{name}`"
        for name, expr in _build_field_exprs(result_fields, "answer", "$").items()
    )
    parsed_df = calls_df.withColumn("answer", try_parse_json("result"))
    return parsed_df.selectExpr(
        "* EXCEPT (result, answer)",
        *field_exprs,
        f"{length_expr} < {min_length} AS incomplete",
    )


def type_contract_results(
    spark: SparkSession,
    data_dir: str,
    result_fields: Sequence[ResultField] = POSITION_RESULT_FIELDS,
) -> DataFrame:
    """Decode the landed position call results into typed columns, with each call's block, account and market."""
    block_expr, account_expr, market_expr = (
        f"get(split(id, ','), {index})" for index in range(3)
    )
    calls_df = read_records(spark, data_dir, POSITION_CALLS).selectExpr(
        "id",
        f"{INTEGER_TEXT.sql(block_expr)} AS block",
        f"{account_expr} AS account",
        f"{market_expr} AS market",
        "market_key",
        "result",
    )
    decoded_df = materialize(decode_call_results(calls_df, result_fields))
    incomplete_count = decoded_df.filter("incomplete").count()
    logger.log(
        logging.WARNING if incomplete_count else logging.INFO,
        "%d contract results are null or short",
        incomplete_count,
    )
    return decoded_df.drop("incomplete")
