"""Small document tables with the oddities of real ones. All texts are made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple], source: str | None = "a") -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else source, len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty, blank and very long texts, equal texts, a row repeated whole."""
    long_text = " ".join(f"word{i * i % 9973}" for i in range(40_000))
    return spark.createDataFrame([
        (1, "one two three four five six", "en", "a", 27), (2, "one two three four five six", "en", "b", 27),
        (3, None, "en", "a", None), (4, "", None, None, 0), (5, " \n\t ", "en", "a", 4), (6, long_text, "en", "a", 1),
        (7, "repeated row", "en", "b", 12), (7, "repeated row", "en", "b", 12), (None, "no id here", None, None, None),
        (None, None, None, None, None)], DOCUMENTS)


def with_clashes(docs: DataFrame) -> DataFrame:
    """The table with extra columns named like the operators' own."""
    names = ["size", "rank", "row", "id", "lines", "keys", "digest", "keep_id", "fingerprint", "component_id", "copies",
             "cut", "cell", "shard", "slot", "p", "rejected", "piece_id", "length", "page", "site", "members"]
    return docs.selectExpr("*", *[f"'x' AS {n}" for n in names])
