"""Exact deduplication against a persistent index of text digests.

The index is a catalog table with one row per distinct text ever kept, bucketed and sorted by digest. New documents
are reduced to their digests, compared with the index by a sort-merge anti-join (the index side is not shuffled, as
its buckets already hold equal digests together), and the digests not seen before are appended. All steps are
DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.staging import staged
from tablecraft.sources.tables import load


def create_index(spark: SparkSession, table: str, buckets: int | None = None) -> None:
    """Create an empty digest index in the catalog; it must not exist yet.

    ``buckets`` is fixed for the life of the index. It defaults to the session's number of shuffle partitions, so
    that one task writes one file of each bucket.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"""CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet
                  CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS""")


def _buckets(spark: SparkSession, table: str) -> int:
    rows = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").collect()
    return int(rows[0]["data_type"])


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Add the new texts of ``docs`` to ``index`` and return one row per document, dropped ones too.

    Columns: ``doc_id``, ``keep_id`` (the document that stays for this text), ``group_size`` (rows of ``docs`` with
    this text), ``kept`` and ``text_sha256``. A text already in the index keeps its earlier document; among new
    copies the largest ``doc_id`` stays. Texts are equal when their UTF-8 bytes are; a null text counts as empty.
    Running a load again after it stopped gives the same result and adds nothing twice. A repeated ``doc_id`` with
    the same text is kept in each of its rows; a null ``doc_id`` stays only where no other row has the text.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs["text"], F.lit(""))
    rows = staged(docs.select("doc_id", F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "digests")
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    fresh = groups.select("digest", "keep_id").join(spark.table(index).hint("merge"), "digest", "left_anti")
    (fresh.write.mode("append").format("parquet").bucketBy(_buckets(spark, index), "digest").sortBy("digest")
     .saveAsTable(index))
    spark.catalog.refreshTable(index)
    # Staged, so that the last join shuffles both sides and a text that holds a large share of the rows is split.
    decided = staged(groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest"), "decided")
    return rows.join(decided, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into a new index and report which of them stay."""
    docs = load(spark, data_dir, "documents")
    index = f"text_digests_{uuid.uuid4().hex}"
    create_index(spark, index)
    return deduplicate(docs, index)


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
