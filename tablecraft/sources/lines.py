"""Loading text lines whose fields are told apart by position, with the lines that don't fit kept beside the table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.catalog import conform, save_table


class Field(NamedTuple):
    """One field of a line: its type, and a time format where it is a time. Only an optional field may be empty."""
    name: str
    type: str
    optional: bool = False
    time_format: str | None = None

    def fits(self, text: Column) -> Column:
        """Whether a text has the form of this field; a number of any size does."""
        if self.time_format:
            right = F.try_to_timestamp(text, F.lit(self.time_format)).isNotNull()
        elif self.type in ("int", "bigint"):
            right = text.rlike(r"\A[+-]?[0-9]+\z")
        elif self.type == "string":
            right = F.lit(True)
        else:
            right = text.try_cast(self.type).isNotNull()
        return F.when(text == "", self.optional).otherwise(right)

    def value(self, text: Column) -> Column:
        """The typed value; it fails where the type can't hold it."""
        given = F.nullif(text, F.lit(""))
        typed = F.to_timestamp(given, self.time_format) if self.time_format else given.cast(self.type)
        return typed.alias(self.name)


def parse_lines(lines: DataFrame, fields: Sequence[Field], sep: str = ",") -> DataFrame:
    """Each ``line`` as read, the ``reason`` why it doesn't fit, and its typed fields, which are NULL with a reason.

    The reason is 'fields' where there are more or fewer than expected, else the name of the first field that doesn't
    have its form. Fields are trimmed of spaces, and empty ones are NULL.
    """
    split = F.transform(F.split("value", re.escape(sep), -1), lambda part: F.trim(part))
    parts = lines.select(F.col("value").alias("line"), split.alias("parts"))
    reason = F.when(F.size("parts") != len(fields), "fields")
    for i, field in enumerate(fields):
        reason = reason.when(~field.fits(F.get("parts", F.lit(i))), field.name)
    fitting = lambda i: F.when(F.col("reason").isNull(), F.get("parts", F.lit(i)))
    return parts.withColumn("reason", reason).select(
        "line", "reason", *[field.value(fitting(i)) for i, field in enumerate(fields)])


def import_lines(spark: SparkSession, path: str, fields: Sequence[Field], table: str, rejects: str,
                 sep: str = ",") -> DataFrame:
    """Load text files into the catalog table ``table`` and the lines that don't fit, with their reasons, into
    ``rejects``, replacing both. Returns all lines as :func:`parse_lines` reads them."""
    found = parse_lines(spark.read.text(path), fields, sep)
    declared = spark.createDataFrame([], ", ".join(f"`{f.name}` {f.type}" for f in fields)).schema
    save_table(conform(found.where("reason IS NULL"), declared), table)
    save_table(found.where("reason IS NOT NULL").select("line", "reason"), rejects)
    return found
