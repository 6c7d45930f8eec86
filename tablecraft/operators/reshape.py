"""Reshaping: wide to long, nested to flat, arrays to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "measure",
         value: str = "value", cast: str | None = None) -> DataFrame:
    """One row per input row and value column, in the given column order; NULL values are kept.

    Values of differing types must share a type, so ``cast`` names one when needed.
    """
    src = df.select(*ids, *[(F.col(v).cast(cast) if cast else F.col(v)).alias(v) for v in values])
    return src.unpivot(list(ids), list(values), name, value)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Lift the fields of a struct column to top-level columns (NULL when the struct is NULL).

    A field named like another top-level column raises ``ValueError`` rather than silently shadowing it.
    """
    field_type = df.schema[struct_col].dataType
    if not isinstance(field_type, StructType):
        raise ValueError(f"{struct_col} is not a struct")
    others = [c for c in df.columns if c != struct_col]
    clash = sorted(set(others) & set(field_type.fieldNames()))
    if clash:
        raise ValueError(f"struct fields clash with columns: {clash}")
    return df.select(*others, *[F.col(f"`{struct_col}`.`{f}`").alias(f) for f in field_type.fieldNames()])


def explode_array(df: DataFrame, col: str, name: str, with_position: bool = False) -> DataFrame:
    """One row per array element; a NULL or empty array gives no row."""
    others = [c for c in df.columns if c != col]
    if with_position:
        return df.select(*others, F.posexplode(col).alias("pos", name))
    return df.select(*others, F.explode(col).alias(name))


def scale_array(col: str, factor: float, element_type: str = "float"):
    """Multiply every element of an array column (NULL elements and NULL arrays stay NULL)."""
    return F.transform(F.col(col), lambda x: (x * F.lit(factor)).cast(element_type))
