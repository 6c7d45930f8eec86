"""Which tables a SQL text reads, as a table function for SQL users."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# FROM or JOIN as a word of its own, white space, and an identifier, which may be qualified. The identifier is only
# looked at, so that one named like these words can start a reference too.
_REFERENCE = re.compile(r"(?<![A-Za-z0-9_.])(?:FROM|JOIN)(?=\s+([A-Za-z_][A-Za-z0-9_.]*))", re.ASCII | re.IGNORECASE)


@F.udtf(returnType="table_name string")
class TableReferences:
    """One row for each table reference in a SQL text, in order, with the name in lower case; none for NULL."""

    def eval(self, sql_text: str | None) -> Iterator[tuple[str]]:
        for name in _REFERENCE.findall(sql_text or ""):
            yield (name.lower(),)


def register(spark: SparkSession, name: str = "table_references") -> None:
    """Offer the function in SQL: ``SELECT ... FROM log, LATERAL table_references(log.sql_text)``."""
    spark.udtf.register(name, TableReferences)
