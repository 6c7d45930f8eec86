"""Grouped aggregation.

Every aggregate here is planned by Spark as a partial aggregate before the shuffle and a final one after it, so a
key that holds a large share of the rows is reduced on the map side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` is true (NULL counts as false); 0, never NULL."""
    return F.count(F.when(cond, F.lit(1)))


def count_distinct_if(cond: Column, *cols: str | Column) -> Column:
    """Distinct non-NULL values (or tuples without NULL) among rows where ``cond`` holds."""
    return F.count_distinct(*[F.when(cond, c if isinstance(c, Column) else F.col(c)) for c in cols])


def distinct_size(*cols: str | Column, where: Column | None = None) -> Column:
    """Number of distinct non-NULL values (or tuples with no NULL part) among rows where ``where`` holds.

    It is the size of a set gathered with partial aggregation, so several of them in one aggregate need no
    ``Expand`` (which copies every row once per distinct count); use it where each group's set is small.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    complete = F.lit(True)
    for p in parts:
        complete = complete & p.isNotNull()
    if where is not None:
        complete = complete & F.coalesce(where, F.lit(False))
    item = parts[0] if len(parts) == 1 else F.struct(*parts)
    return F.size(F.collect_set(F.when(complete, item))).cast("bigint")


def null_unless_any(cond: Column, value: Column) -> Column:
    """``value`` when at least one row satisfied ``cond``, else NULL (a feature with no qualifying rows)."""
    return F.when(F.max(F.coalesce(cond, F.lit(False)).cast("int")) == 1, value)


def profile(df: DataFrame, value: str) -> list[Column]:
    """Count, non-NULL count, mean, sample standard deviation, minimum and maximum of one column."""
    return [F.count(F.lit(1)).alias("rows"),
            F.count(value).alias(f"{value}_count"),
            F.avg(value).alias(f"{value}_mean"),
            F.stddev_samp(value).alias(f"{value}_stddev"),
            F.min(value).alias(f"{value}_min"),
            F.max(value).alias(f"{value}_max")]


def column_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its minimum, maximum and NULL count and the table's row count, in one pass.

    All statistics come from a single aggregate over the table; the wide result row is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    wide = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_value"),
                 F.col(f"{c}__max").alias("max_value"), F.col(f"{c}__nulls").alias("null_count"),
                 F.col("_rows").alias("row_count")) for c in columns]))
    return wide.select(stacked)


def rows_at_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Whole rows holding their group's greatest non-NULL ``value``; ties all stay.

    The maxima are a partial-aggregated table with one row per group, joined back on the keys, so a hot group is
    never sorted or gathered in one task (a rank window would do both).
    """
    peaks = df.groupBy(*keys).agg(F.max(value).alias("_peak")).filter(F.col("_peak").isNotNull())
    return (df.join(peaks, list(keys), "inner").filter(F.col(value) == F.col("_peak"))
            .select(*df.columns))


def unordered_pair_counts(df: DataFrame, keys: Sequence[str], a: str, b: str, name: str = "links",
                          out_a: str = "id_a", out_b: str = "id_b") -> DataFrame:
    """Count rows per unordered pair of ``a`` and ``b`` (as text): the smaller value first.

    The swap is an explicit comparison, not ``least``/``greatest``, which would skip a NULL endpoint.
    """
    ta, tb = F.col(a).cast("string"), F.col(b).cast("string")
    swap = ta > tb
    return (df.select(*keys, F.when(swap, tb).otherwise(ta).alias(out_a), F.when(swap, ta).otherwise(tb).alias(out_b))
            .groupBy(*keys, out_a, out_b).agg(F.count(F.lit(1)).alias(name)))


def weighted_mean(mean: str | Column, weight: str | Column, scale: int = 2) -> Column:
    """sum(mean x weight) / sum(weight), rounded half away from zero; NULL means add only to the denominator.

    ``mean`` has at most 6 decimals and ``weight`` is a whole number. The quotient is rounded once: twice the scaled
    sum plus the weight, divided by twice the weight in whole numbers.
    """
    m = F.col(mean) if isinstance(mean, str) else mean
    w = F.col(weight) if isinstance(weight, str) else weight
    total = F.sum((m.cast("decimal(20,6)") * (2 * 10 ** scale)).cast("decimal(24,6)") * w.cast("decimal(12,0)"))
    weights = F.sum(w.cast("decimal(12,0)"))
    units = F.call_function("div", F.abs(total) + weights, F.when(weights > 0, 2 * weights))
    return (F.signum(total) * units / 10 ** scale).cast("double")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    ``orderBy().limit(k)`` is planned as a per-partition top-k followed by a merge of k rows per partition, so the
    whole input is never sorted or moved to one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def word_counts(df: DataFrame, text: str, word: str = "word", name: str = "n") -> DataFrame:
    """Count words of a text column: lower-cased, split on single spaces, empty pieces dropped; most frequent
    first, then by word."""
    words = df.select(F.explode(F.split(F.lower(F.col(text)), " ")).alias(word)).filter(F.col(word) != "")
    return words.groupBy(word).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), word)


def key_value_counts(df: DataFrame, text: str, sep: str = "=", key: str = "pair_key", name: str = "n") -> DataFrame:
    """Split ``key<sep>value`` texts at the first separator and count texts per key."""
    k = F.substring_index(F.col(text), sep, 1)
    return df.select(k.alias(key)).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sorted_list(values: str | Column) -> Column:
    """All values of a group, ascending, repeats kept."""
    return F.sort_array(F.collect_list(values))


def group_stats(df: DataFrame, keys: Sequence[str], value: str, id_col: str, scale: int = 2) -> DataFrame:
    """Maximum, minimum, mean rounded to ``scale`` places and distinct ``id_col`` count per group."""
    return df.groupBy(*keys).agg(F.max(value).alias(f"max_{value}"), F.min(value).alias(f"min_{value}"),
                                 F.round(F.avg(value), scale).alias(f"avg_{value}"),
                                 F.count_distinct(id_col).alias(f"distinct_{id_col}"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per numeric column, typed (one aggregate pass;
    ``DataFrame.describe`` returns text)."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std"),
                 F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__std").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols])))


def pivot_counts(df: DataFrame, keys: Sequence[str], category: str, values: Sequence[str], flag: Column) -> DataFrame:
    """Per key, ``active_<v>_count`` (rows where ``flag`` holds) and ``<v>_count`` for each listed category value;
    0, never NULL. The value list is given, so no extra pass discovers it."""
    aggs = []
    for v in values:
        is_v = F.col(category) == v
        aggs += [count_if(is_v & flag).alias(f"active_{v.lower()}_count"), count_if(is_v).alias(f"{v.lower()}_count")]
    return df.groupBy(*keys).agg(*aggs)


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str, op: str = "sum") -> DataFrame:
    """An associative fold per key (sum, min, max, count, product), planned as partial and final aggregates."""
    folds = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "product": F.product}
    return df.groupBy(*keys).agg(folds[op](value).alias(value))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean from a mergeable (sum, count) state, with the state kept for later merging."""
    return df.groupBy(*keys).agg(F.sum(value).alias(f"{value}_sum"), F.count(value).alias(f"{value}_count"),
                                 F.avg(value).alias(f"{value}_mean"))
