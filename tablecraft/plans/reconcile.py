"""Row-level reconciliation of source and target tables.

Each configured pair is compared on typed rows (never on concatenated strings), NULL equal to NULL, respecting
duplicates: a row appears as ``source_only`` as many times as its source count exceeds its target count, and as
``target_only`` the other way round. A pair whose column names, types or order differ fails alone with a status
line and yields no difference rows; other pairs go on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.sets import multiset_difference


def schema_problem(source: DataFrame, target: DataFrame) -> str | None:
    s = [(f.name, f.dataType.simpleString()) for f in source.schema.fields]
    t = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    if s == t:
        return None
    if sorted(s) == sorted(t):
        return "column order differs"
    return f"schema differs: source {s} target {t}"


def reconcile(spark: SparkSession, pairs: Sequence[tuple[str, DataFrame, DataFrame]], out_path: str,
              param_col: str | None = None, values: Sequence | None = None) -> dict[str, DataFrame]:
    """Compare every pair and write, under ``out_path``, the differences of each pair as CSV (``<name>/``) and one
    status line per pair (``_status/``). Optionally restrict both sides to ``param_col IN values``.

    Returns the difference rows per pair name (pairs that failed their schema check are absent).
    """
    statuses, diffs = [], {}
    for name, source, target in pairs:
        if param_col is not None and values is not None:
            source = source.filter(F.col(param_col).isin(*values))
            target = target.filter(F.col(param_col).isin(*values))
        problem = schema_problem(source, target)
        if problem:
            statuses.append((name, "failed", problem, None))
            continue
        diff = multiset_difference(source, target).persist()
        diff.write.mode("overwrite").option("header", "true").csv(f"{out_path}/{name}")
        n = diff.count()
        statuses.append((name, "matched" if n == 0 else "differs", None, n))
        diffs[name] = diff
    (spark.createDataFrame(statuses, "pair string, status string, detail string, differences long")
     .coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{out_path}/_status"))
    return diffs
