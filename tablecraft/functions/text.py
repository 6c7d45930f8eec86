"""Text cleaning and key building.

Spark's ``trim`` removes spaces only (not tabs or newlines); the helpers below rely on that, and say so.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c: str | Column) -> Column:
    """Trimmed and upper-cased text, for codes that arrive in mixed case or padded with spaces."""
    return F.upper(F.trim(col_of(c)))


def blank_to_null(c: str | Column) -> Column:
    """NULL for empty text or text of spaces only; any other value is returned untrimmed."""
    c = col_of(c)
    return F.when(F.length(F.trim(c)) > 0, c)


def lower_with_sentinels(c: str | Column, sentinels: Iterable[str] = ("null",)) -> Column:
    """Lower-cased text, NULL when the lower-cased text is one of ``sentinels`` (given in lower case)."""
    low = F.lower(col_of(c))
    return F.when(~low.isin(*sentinels), low)


def upper_with_sentinels(c: str | Column, sentinels: Iterable[str] = ("0",)) -> Column:
    """Upper-cased text, NULL when it is one of ``sentinels``."""
    up = F.upper(col_of(c))
    return F.when(~up.isin(*sentinels), up)


def splice_key(c: str | Column, spans: Sequence[tuple[int, int]]) -> Column:
    """Join 1-based inclusive character spans of a text, e.g. ``[(1, 11), (13, 14)]``."""
    c = col_of(c)
    return F.concat(*[F.substring(c, lo, hi - lo + 1) for lo, hi in spans])


def composite_key(cols: Sequence[str | Column], sep: str = "|", skip_nulls: bool = False,
                  fallback: str | Column | None = None) -> Column:
    """A key from several parts.

    With ``skip_nulls`` the NULL parts are left out (``concat_ws``); otherwise any NULL part makes the key NULL and
    the ``fallback`` is used instead.
    """
    parts = [col_of(c).cast("string") for c in cols]
    if skip_nulls:
        return F.concat_ws(sep, *parts)
    key = F.concat_ws(sep, *parts)
    key = F.when(F.greatest(*[p.isNull().cast("int") for p in parts]) == 0, key) if len(parts) > 1 else parts[0]
    if fallback is not None:
        key = F.coalesce(key, col_of(fallback) if not isinstance(fallback, str) else F.lit(fallback))
    return key
