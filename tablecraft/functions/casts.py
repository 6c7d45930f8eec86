"""Casting text to types without failing the job, and time keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tablecraft.functions.text import col_of


def try_cast_text(c: str | Column, data_type: DataType | str) -> Column:
    """Trim and cast; text that is not a valid literal of the type (``'n/a'``, ``'1.5'`` for an int) gives NULL."""
    dt = data_type if isinstance(data_type, str) else data_type.simpleString()
    return F.trim(col_of(c)).try_cast(dt)


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to the types of ``schema`` by name, bad values to NULL, keeping the schema's order."""
    return df.select(*[try_cast_text(f.name, f.dataType).alias(f.name) for f in schema.fields])


def epoch_text(seconds: str | Column, fmt: str) -> Column:
    """Epoch seconds written as UTC text in a ``date_format`` pattern, e.g. ``yyyyMMddHH``."""
    return F.date_format(F.timestamp_seconds(col_of(seconds)), fmt)


def days_between(end: str | Column, start: str | Column, inclusive: bool = False) -> Column:
    d = F.datediff(col_of(end), col_of(start))
    return d + 1 if inclusive else d


def parse_timestamp(c: str | Column, fmt: str) -> Column:
    """Text to timestamp in a ``date_format`` pattern; empty or unparsable text gives NULL instead of failing."""
    return F.try_to_timestamp(F.trim(col_of(c)), F.lit(fmt))
