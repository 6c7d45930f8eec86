"""Rule-based labelling: first matching rule, code recoding and inclusive ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """The label of the first rule whose condition is true (a chained CASE WHEN); ``default`` otherwise."""
    expr = None
    for cond, label in rules:
        value = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default)) if default is not None else expr


def recode(c: Column, mapping: Mapping[str, str], default: object = None) -> Column:
    """Map codes to labels through a literal map; unknown codes get ``default``."""
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    looked = F.try_element_at(m, c)
    return F.coalesce(looked, F.lit(default)) if default is not None else looked


def label_ranges(c: Column, ranges: Sequence[tuple[object, object, str]], default: object = None) -> Column:
    """Label inclusive ranges ``(lo, hi, label)``; the first range containing the value wins."""
    return first_match([(c.between(lo, hi), label) for lo, hi, label in ranges], default)


def indicator(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
