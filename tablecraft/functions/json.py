"""JSON text in columns: parsing message values and rendering rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tablecraft.functions.text import col_of


def text_fields(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def parse_object(value: str | Column, schema: StructType) -> Column:
    """Parse JSON text into a struct; NULL unless the text is one valid JSON object, white space around it allowed.

    A JSON parser stops after the first value and accepts anything behind it. So the text is first read as the first of
    two elements of an array: only where nothing but the object stands in it, the second one is the one added here.
    """
    v, options = col_of(value), {"allowSingleQuotes": "false"}
    closed = F.from_json(F.concat(F.lit("["), v, F.lit(',"end"]')), ArrayType(StringType()), options)
    # Both conditions are on one element of an array, so that the text is parsed once for the two.
    two = F.exists(F.array(closed), lambda a: (F.size(a) == 2) & (F.get(a, F.lit(1)) == "end"))
    alone = v.rlike(r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z") & two
    return F.when(alone, F.from_json(v, schema, options))


def to_json_object(cols: Sequence[str | Column]) -> Column:
    """Compact JSON text of an object of the given columns, in order; NULL fields are left out."""
    return F.to_json(F.struct(*[col_of(c) for c in cols]), {"ignoreNullFields": "true"})
