"""Money and rounding.

Amounts stored as binary floats are compared and summed in whole cents or decimals, so a total never depends on the
order in which partial sums meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.text import col_of


def to_cents(c: str | Column) -> Column:
    """The stored amount times 100, rounded half away from zero to a whole number of cents."""
    return F.round(col_of(c).cast("double") * 100).cast("bigint")


def rounded_decimal(c: str | Column, scale: int = 2, precision: int = 18) -> Column:
    """The amount as a decimal rounded half away from zero to ``scale`` places."""
    return F.round(col_of(c).cast("double").cast(f"decimal(38,{scale + 6})"), scale).cast(
        f"decimal({precision},{scale})")


def exact_mean(c: str | Column, scale: int = 2) -> Column:
    """Mean of the non-NULL values computed in decimals and rounded half away from zero to ``scale`` places.

    Values are taken at their shortest decimal form (4.7 is 4.7, not the nearest binary fraction), so a mean that
    lies exactly on a rounding tie rounds away from zero, as it would by hand.
    """
    return F.round(F.avg(col_of(c).cast("decimal(38,9)")), scale).cast("double")


def signed_amount(amount: str | Column, code: str | Column, credit_codes) -> Column:
    """Negate the amount for the listed codes."""
    a = col_of(amount)
    return F.when(col_of(code).isin(*credit_codes), -a).otherwise(a)


def numeric_difference(a: str | Column, b: str | Column, scale: int | None = None) -> Column:
    d = F.abs(col_of(a) - col_of(b))
    return F.round(d, scale) if scale is not None else d
