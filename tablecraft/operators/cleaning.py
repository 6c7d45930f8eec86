"""Whole-table cleaning: trimming, missing-value markers, defaults, filters and audit stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablecraft.functions.text import blank_to_null


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def trim_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip spaces (not tabs or newlines) from the given text columns, or from every text column."""
    targets = set(cols or string_columns(df))
    return df.select(*[F.trim(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def normalize_missing(df: DataFrame, cols: Sequence[str] | None = None, sentinels: Iterable[str] = ()) -> DataFrame:
    """Empty or blank text and the given sentinel texts (such as 'null' or '\\N') become NULL; other values stay
    as they are, untrimmed."""
    targets = set(cols or string_columns(df))
    marks = list(sentinels)

    def clean(c: str) -> Column:
        v = blank_to_null(c)
        return F.when(~F.col(c).isin(*marks), v) if marks else v
    return df.select(*[clean(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs column by column with a default (a literal or a Column)."""
    def filled(c: str) -> Column:
        v = defaults[c]
        return F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)).alias(c)
    return df.select(*[filled(c) if c in defaults else F.col(c) for c in df.columns])


def filter_in(df: DataFrame, col: str, values: Sequence, negate: bool = False, keep_null: bool = False) -> DataFrame:
    """Rows whose ``col`` is (or, with ``negate``, is not) in ``values``; ``keep_null`` also keeps NULLs, which a
    plain NOT IN would drop."""
    hit = F.col(col).isin(*values)
    cond = ~hit if negate else hit
    return df.filter(cond | F.col(col).isNull()) if keep_null else df.filter(cond)


def filter_recent(df: DataFrame, ts: str, as_of: dt.datetime, span: dt.timedelta) -> DataFrame:
    """Rows with ``as_of - span <= ts <= as_of`` (the last hour, day, 30 days...); pushed to the scan."""
    return df.filter(F.col(ts).between(F.lit(as_of - span), F.lit(as_of)))


def with_audit_columns(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Stamp created, modified and processing dates: ``as_of`` when given (reruns stay reproducible), else the
    query's start time."""
    at = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    return df.select("*", at.alias("created_at"), at.alias("modified_at"), F.to_date(at).alias("processing_date"))
