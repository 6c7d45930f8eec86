"""Decimals carried as two's-complement bytes inside JSON text.

Some message producers write a decimal as its unscaled big-endian two's-complement bytes, each byte escaped as
``\\u00XX``. A JSON parser turns those escapes into raw characters U+0000..U+00FF; a text reader keeps them
escaped. Both forms decode alike here, entirely with built-in expressions.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.text import col_of


def byte_hex(c: str | Column) -> Column:
    """The bytes as hex text: escaped form (``\\u00f4``) keeps the low byte of each 4-digit group; raw form maps
    each character to its ISO-8859-1 byte."""
    s = col_of(c)
    escaped = F.regexp_replace(F.regexp_replace(s, r"\\u", ""), "(?s)..(..)", "$1")
    raw = F.hex(F.encode(s, "ISO-8859-1"))
    return F.upper(F.when(s.rlike(r"\\u[0-9A-Fa-f]{4}"), escaped).otherwise(raw))


def signed_big_endian(hex_text: Column, scale: int = 2, precision: int = 18) -> Column:
    """Hex text of big-endian two's-complement bytes as a decimal with ``scale`` places (NULL stays NULL).

    Up to seven bytes are read in one 64-bit conversion. Wider values read the first byte as signed and fold every
    following byte in (``acc * 256 + byte``) in decimal(38,0), so intermediate values never exceed the result's
    magnitude and values wider than 64 bits decode too (up to 38 digits).
    """
    n = (F.length(hex_text) / 2).cast("int")
    first = F.conv(F.substring(hex_text, 1, 2), 16, 10).cast("int")
    lead = F.when(first >= 128, first - 256).otherwise(first).cast("decimal(38,0)")
    folded = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lead,
        lambda acc, i: F.when(i < n, (acc * 256 + F.conv(F.substring(hex_text, i * 2 + 1, 2), 16, 10)
                                      .cast("decimal(38,0)")).cast("decimal(38,0)")).otherwise(acc))
    # Up to seven bytes fit a 64-bit integer exactly: read them in one conversion and correct the sign.
    short = F.conv(hex_text, 16, 10).cast("bigint")
    span = F.call_function("shiftleft", F.lit(1).cast("bigint"), n * 8)
    short = F.when(first >= 128, short - span).otherwise(short)
    value = F.when(F.length(hex_text) == 0, F.lit(None)).when(n <= 7, short.cast("decimal(38,0)")).otherwise(folded)
    unit = F.lit(decimal.Decimal(1).scaleb(-scale))
    return (value * unit).cast(f"decimal({precision},{scale})")


def decode_escaped_decimal(c: str | Column, scale: int = 2, precision: int = 18) -> Column:
    return signed_big_endian(byte_hex(c), scale, precision)


def encode_cents(cents: str | Column) -> Column:
    """Inverse for tests and producers: a whole number as its shortest two's-complement bytes, each escaped as
    ``\\u00XX`` (NULL stays NULL)."""
    v = col_of(cents).cast("bigint")
    h = F.hex(v)
    h = F.when(F.length(h) % 2 == 1, F.concat(F.lit("0"), h)).otherwise(h)
    positive = F.regexp_replace(F.concat(F.lit("00"), h), "^(00)+(?=(00)|[0-7])", "")
    shortest = F.when(v >= 0, positive).otherwise(F.regexp_replace(h, "^(FF)+(?=[89A-F])", ""))
    return F.regexp_replace(shortest, "(..)", r"\\u00$1")
