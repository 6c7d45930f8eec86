"""A training corpus from raw documents, in stages that are each written before the next one starts.

Toxic documents go, then boilerplate lines, then near duplicates; what is left is mixed to the sources' target
weights and packed into training sequences. Every stage takes ``(spark, docs, data_dir)`` and returns a table with the
columns of ``documents``, the last one the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm import line_dedup, mixing, packing, simhash, toxicity
from tablecraft.llm.staging import staged
from tablecraft.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the labelled documents of ``data_dir``, doesn't judge toxic."""
    return toxicity.drop_toxic(docs, load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many pages of their source share."""
    return line_dedup.drop_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
