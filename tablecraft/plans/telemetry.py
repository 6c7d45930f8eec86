"""Melting wide telemetry CSV files into one long table.

Files are named ``<vehicle>_<feed>_<time>.csv``; each has a header line whose first columns vary by feed and over
time. Files are read line by line; each data line is joined to its own file's header, zipped with it and exploded,
so the plan is the same however many distinct headers or files there are, large files split across tasks, and no
file list or data passes through the driver.

Output is six texts: vehicle, feed, file time, row time, attribute and value. The row-time column is itself emitted
as an attribute, an empty or blank cell becomes the text ``null``, and a blank header name ends the columns (a
trailing comma). All but the value are trimmed. A field in double quotes may hold commas, and doubled quotes for one.
A line shorter than its header has empty cells at its end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import configure
from tablecraft.sources.tables import load

#: Feeds of the vehicles, as named in their files.
VEHICLE_FEEDS = ["Trip-Detail", "RVD"]


def feed_of(path: Column, feeds: Sequence[str]) -> Column:
    """The feed named in the path (case-insensitive); a later name in ``feeds`` takes priority."""
    found = None
    for name in feeds:
        hit = F.upper(path).contains(name.upper())
        found = F.when(hit, F.lit(name)) if found is None else F.when(hit, F.lit(name)).otherwise(found)
    return found


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of texts, without the quotes around them."""
    quoted = r'"[^"]*+(?:""[^"]*+)*+"'
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({quoted}(?=,|$)|[^,]*)"), 1)
    unquoted = F.transform(fields, lambda f: F.when(f.rlike(f"^{quoted}$"), F.replace(
        F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    # Splitting is several times faster and does for lines without quotes, which are nearly all of them.
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ",", -1))


def describe_files(files: DataFrame, feeds: Sequence[str], row_time_col: str = "time_stamp") -> DataFrame:
    """What the lines of a file share, from its ``path`` and its ``header`` line: the parts of its name as ``vehicle``,
    ``feed`` and ``file_time``, its columns' names ``attrs`` and the place ``time_at`` of the row time among them."""
    name = F.regexp_extract("path", r"([^/]+)\.[A-Za-z]+$", 1)
    feed = feed_of(F.col("path"), feeds)
    sep = F.concat(F.lit("_"), feed, F.lit("_"))
    named = files.withColumn("names", F.transform(csv_fields(F.col("header")), lambda h: F.trim(h)))
    blank_at = F.array_position("names", "")
    width = F.when(blank_at == 0, F.size("names")).otherwise(blank_at - 1).cast("int")
    attrs = F.slice("names", 1, width)
    return named.select(
        *files.columns, F.trim(F.call_function("substring_index", name, sep, F.lit(1))).alias("vehicle"),
        F.trim(feed).alias("feed"), F.trim(F.call_function("substring_index", name, sep, F.lit(-1))).alias("file_time"),
        attrs.alias("attrs"), (F.array_position(attrs, row_time_col).cast("int") - 1).alias("time_at"))


def melt_lines(lines: DataFrame) -> DataFrame:
    """Melt data lines, each with what :func:`describe_files` says of its file."""
    rows = lines.withColumn("cells", csv_fields(F.col("line")))
    melted = rows.select(
        "vehicle", "feed", "file_time",
        F.trim(F.get("cells", "time_at")).alias("row_time"),
        F.inline(F.arrays_zip(F.col("attrs").alias("attribute"),
                              F.slice("cells", 1, F.size("attrs")).alias("value"))))
    value = F.when(F.col("value").isNull() | (F.trim(F.col("value")) == ""), F.lit("null")).otherwise(F.col("value"))
    return melted.select("vehicle", "feed", "file_time", "row_time", "attribute", value.alias("value"))


def melt_telemetry(spark: SparkSession, folder: str, feeds: Sequence[str], row_time_col: str = "time_stamp",
                   glob: str = "*.csv") -> DataFrame:
    """Melt every CSV file of ``folder``, read line by line.

    A file's header is the first line of its first split that isn't empty. The headers (one row per file) are joined
    back to the other lines, so large files split across tasks like any text input. Lines that repeat their file's
    header are headers too, as in files that were appended to each other.
    """
    configure(spark)
    lines = (spark.read.text(folder, pathGlobFilter=glob)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_start"),
                     F.col("value").alias("line")).filter(F.col("line") != ""))
    headers = (lines.filter(F.col("_start") == 0).withColumn("_pos", F.monotonically_increasing_id())
               .groupBy("path").agg(F.min_by("line", "_pos").alias("header")))
    # Headers are parsed before the join, once for each file and not for each line.
    data = lines.join(describe_files(headers, feeds, row_time_col), "path").filter(F.col("line") != F.col("header"))
    return melt_lines(data)


def melt_stored_files(files: DataFrame, feeds: Sequence[str], row_time_col: str = "time_stamp") -> DataFrame:
    """Melt CSV files kept as rows of ``path`` and ``content``. Files without text or with only a header give no rows."""
    lines = F.filter(F.split("content", "\r?\n"), lambda line: line != "")
    split = files.select("path", lines.alias("lines")).withColumn("header", F.get("lines", F.lit(0)))
    described = describe_files(split, feeds, row_time_col).withColumn("line", F.explode("lines"))
    return melt_lines(described.where(F.col("line") != F.col("header")))


def run_telemetry_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells of the vehicles' telemetry files in one long table."""
    return melt_stored_files(load(spark, data_dir, "telemetry_files"), VEHICLE_FEEDS)
