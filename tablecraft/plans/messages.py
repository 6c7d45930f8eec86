"""Jobs over message envelopes: decimal amounts carried as escaped bytes, and flattening parsed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablecraft.functions.decimals import decode_escaped_decimal

AMOUNT_FIELDS = ["Subtotal", "Price"]


def amount_message_schema(fields=AMOUNT_FIELDS) -> StructType:
    amount = StructType([StructField("bytes", StringType())])
    return StructType([StructField("Message", StructType(
        [StructField("id", LongType())] + [StructField(f, amount) for f in fields]))])


def decode_amount_messages(messages: DataFrame, value_col: str = "value", fields=AMOUNT_FIELDS,
                           scale: int = 2) -> DataFrame:
    """One row per message: its id and each amount field decoded to ``decimal(18, scale)``.

    The JSON parser unescapes ``\\u00XX`` into raw characters; the decoder reads either form.
    """
    m = F.from_json(F.col(value_col), amount_message_schema(fields))
    parsed = messages.select(m["Message"].alias("m"))
    return parsed.select(F.col("m.id").alias("id"),
                         *[decode_escaped_decimal(F.col(f"m.{f}.bytes"), scale).alias(f.lower()) for f in fields])
