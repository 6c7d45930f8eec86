"""Data-quality splits: castable and corrupt records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.functions.casts import try_cast_text
from tablecraft.functions.json import parse_object


def split_castable(df: DataFrame, schema: StructType, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose required text columns are present and cast to their types, the other rows); one scan each."""
    ok = None
    for f in schema.fields:
        if f.name in required:
            c = try_cast_text(f.name, f.dataType).isNotNull()
            ok = c if ok is None else ok & c
    ok = ok if ok is not None else F.lit(True)
    flagged = df.withColumn("_ok", ok)
    return flagged.filter("_ok").drop("_ok"), flagged.filter(~F.col("_ok")).drop("_ok")


def split_corrupt(df: DataFrame, text_col: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(parsed records with the schema's fields, records whose text is not a valid JSON object, raw text kept)."""
    parsed = df.withColumn("_rec", parse_object(text_col, schema))
    good = parsed.filter(F.col("_rec").isNotNull()).select(*df.columns, "_rec.*")
    bad = parsed.filter(F.col("_rec").isNull()).drop("_rec")
    return good, bad
