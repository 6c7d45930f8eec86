"""Typed value pairs and reference checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.operators import joins


def typed_pairs(df: DataFrame, typed: Sequence[tuple[str, str]], time: str) -> DataFrame:
    """Expand typed values into value-ordered pairs with first and last time seen and the number of rows.

    ``typed`` lists (column, type name). Every row gives one pair per two columns, in column order (a with b, b with
    c, a with c, ...); the smaller value (as text) comes first, equal values keep column order. Pairs with a NULL
    value are skipped. One aggregate with partial aggregation folds the pairs.
    """
    items = [(F.col(c).cast("string"), t) for c, t in typed]
    combos = [(i, j) for i in range(len(items)) for j in range(i + 1, len(items))]
    ordered = sorted(combos, key=lambda p: (p[1] - p[0], p[0]))  # adjacent pairs first, as in a, b / b, c / a, c
    structs = [F.struct(items[i][0].alias("v1"), F.lit(items[i][1]).alias("t1"),
                        items[j][0].alias("v2"), F.lit(items[j][1]).alias("t2")) for i, j in ordered]
    p = df.select(F.col(time).alias("_time"), F.inline(F.array(*structs))).filter(
        F.col("v1").isNotNull() & F.col("v2").isNotNull())
    swap = F.col("v1") > F.col("v2")
    return (p.select(F.when(swap, F.col("v2")).otherwise(F.col("v1")).alias("value_a"),
                     F.when(swap, F.col("t2")).otherwise(F.col("t1")).alias("type_a"),
                     F.when(swap, F.col("v1")).otherwise(F.col("v2")).alias("value_b"),
                     F.when(swap, F.col("t1")).otherwise(F.col("t2")).alias("type_b"), "_time")
            .groupBy("value_a", "type_a", "value_b", "type_b")
            .agg(F.min("_time").alias("first_seen"), F.max("_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("rows")))


def check_references(df: DataFrame, checks: Sequence[tuple[str, DataFrame, Sequence[str], Sequence[str],
                                                           dict[str, str]]]) -> DataFrame:
    """Check each row's codes against reference tables and enrich it from them.

    ``checks`` holds (reason, reference, row key columns, reference key columns, {reference column: output name}).
    The reference is reduced to one row per key before the left join, so repeated reference keys never multiply
    rows; a row whose key is missing (or NULL) gets ``reason`` in its ``reasons`` array and NULL attributes.
    ``status`` is 'good' when ``reasons`` is empty, else 'rejected'.
    """
    out = df
    flags = []
    for i, (reason, ref, keys, ref_keys, attrs) in enumerate(checks):
        found = f"_found_{i}"
        r = (ref.select(*[F.col(k).alias(f"_k{i}_{n}") for n, k in enumerate(ref_keys)],
                        *[F.col(a).alias(o) for a, o in attrs.items()])
             .dropDuplicates([f"_k{i}_{n}" for n in range(len(ref_keys))]).withColumn(found, F.lit(True)))
        cond = None
        for n, k in enumerate(keys):
            c = out[k] == r[f"_k{i}_{n}"]
            cond = c if cond is None else cond & c
        out = out.join(r, cond, "left").drop(*[f"_k{i}_{n}" for n in range(len(ref_keys))])
        flags.append((reason, F.col(found)))
    reasons = F.filter(F.array(*[F.when(f.isNull(), F.lit(r)) for r, f in flags]), lambda x: x.isNotNull())
    return (out.withColumn("reasons", reasons)
            .withColumn("status", F.when(F.size("reasons") == 0, F.lit("good")).otherwise(F.lit("rejected")))
            .drop(*[f"_found_{i}" for i in range(len(checks))]))


def first_available(cols: Sequence[str | Column]) -> Column:
    """The first non-NULL value by source priority."""
    return F.coalesce(*[F.col(c) if isinstance(c, str) else c for c in cols])
