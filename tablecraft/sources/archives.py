"""Rows of CSV files packed in zip archives.

Spark lists the archives (``binaryFile``) and each task opens its own archives with Python's ``zipfile`` inside
``mapInPandas``; the driver only sees file paths. Each task reads its members as text, which Spark casts to the declared
schema, so no archive is ever unpacked to a local folder.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


CHUNK_ROWS = 100_000


def _text_frame(raw: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    return raw.reindex(columns=names).astype("object").where(lambda x: x.notna(), None)


def read_zipped_csv(spark: SparkSession, folder: str, schema: StructType, header: bool = True,
                    glob: str = "*.zip") -> DataFrame:
    """Every CSV member of every zip archive in ``folder``; an empty folder gives no rows and no error.

    Empty fields are NULL. Columns are matched to the schema by header name when ``header`` is set.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "false")
             .load(folder).select("path", "content"))
    names = schema.fieldNames()

    def unpack(batches):
        for pdf in batches:
            for content in pdf["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in sorted(zf.namelist()):
                        if member.endswith("/") or not member.lower().endswith(".csv"):
                            continue
                        with zf.open(member) as fh:
                            # Parsed in chunks, so a large member never sits whole in the task's memory.
                            for raw in pd.read_csv(fh, header=0 if header else None, dtype=str,
                                                   keep_default_na=False, na_values=[""],
                                                   names=None if header else names, chunksize=CHUNK_ROWS):
                                yield _text_frame(raw, names)

    # Python hands on text; Spark casts it, so that no number or date passes through a pandas type.
    text = files.mapInPandas(unpack, StructType([StructField(n, StringType()) for n in names]))
    return text.select(*[F.trim(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != StringType() else f.name
                         for f in schema.fields])
