"""Plugging user functions into the jobs.

The library's own operators use built-in expressions; user code that has no built-in form runs as Arrow-batched
pandas UDFs (vectorised, not row at a time) and can be registered for SQL.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def scalar_udf(fn: Callable[..., pd.Series], return_type: DataType | str, name: str | None = None,
               spark: SparkSession | None = None):
    """A vectorised user function of one or more columns; with ``name`` and ``spark`` it is also usable in SQL."""
    udf = F.pandas_udf(fn, return_type)
    if name and spark is not None:
        spark.udf.register(name, udf)
    return udf


def struct_udf(fn: Callable[[pd.DataFrame], pd.DataFrame], return_type: DataType | str):
    """A user function that takes a struct (a pandas DataFrame per batch) and returns a struct (a DataFrame),
    whose fields can then be split into columns with ``select("result.*")``."""
    return F.pandas_udf(fn, return_type)


def table_udf(fn: Callable[[pd.Series], pd.Series], element_type: DataType | str):
    """A user function giving many rows per input row: it returns a list per value, exploded by the caller with
    ``explode`` (or ``posexplode`` to keep positions)."""
    et = element_type if isinstance(element_type, DataType) else None
    return F.pandas_udf(fn, ArrayType(et) if et is not None else f"array<{element_type}>")
