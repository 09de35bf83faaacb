"""Exact arithmetic on amounts, represented as decimals with a scale of 18."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

AMOUNT_TYPE = "decimal(38,18)"
_FULL_PRECISION_FORMAT = f"S{'0' * 20}.{'0' * 18}"


def total(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0 and returning 0 for empty input."""
    return coalesce(F.sum(column), lit(0))


def totals(*columns: str) -> list[Column]:
    """Return the `total` of each column, aliased to the column's name."""
    return [expr(f"coalesce(sum(`{column}`), 0) AS `{column}`") for column in columns]


def net(*addends: str, less: Sequence[str] = ()) -> Column:
    """Add and subtract amounts, given as SQL expressions, without precision loss. Return null if any operand is null.

    Spark's `+` on two maximum-precision decimals drops the 18th decimal place to make room for a carry. Casting the
    operands to a lower precision avoids this; the rare amounts too large for that cast are added as unscaled integers.
    """

    def build_sum_sql(cast_term: Callable[[str], str]) -> str:
        return " - ".join([" + ".join(map(cast_term, addends)), *map(cast_term, less)])

    precision = 39 - len(addends) - len(less)
    narrowed_sql = build_sum_sql(
        lambda term: f"try_cast({term} AS decimal({precision},18))"
    )
    unscaled_sql = build_sum_sql(
        lambda term: f"CAST(replace(to_char({term}, '{_FULL_PRECISION_FORMAT}'), '.', '') AS decimal(38,0))"
    )
    return expr(
        f"coalesce({narrowed_sql}, CAST(concat({unscaled_sql}, 'E-18') AS {AMOUNT_TYPE}))"
    )


def negate_amount(amount: str) -> Column:
    """Negate an amount without precision loss. Spark's unary minus keeps only 34 significant digits."""
    return net("0", less=[amount])


def percent_of(amount: str, percent: int) -> Column:
    """Return a percentage of a non-negative amount, rounded down. Integer and fractional parts are scaled separately."""
    return net(
        f"floor({amount}) * {percent} * 0.01",
        f"floor({amount} % 1 * {percent} * 0.01, 18)",
    )


def sum_by_sign(amount: str, positive_alias: str, negative_alias: str) -> list[Column]:
    """Return two aliased aggregates: the sum of the positive amounts and the absolute sum of the negative ones."""
    return [
        expr(f"coalesce(sum(greatest({amount}, 0)), 0)").alias(positive_alias),
        negate_amount(f"coalesce(sum(least({amount}, 0)), 0)").alias(negative_alias),
    ]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
