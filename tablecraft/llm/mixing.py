"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a target number of words. Where the target is more than the source holds, every document is first
taken whole as many times as fits; what remains is a sample. Documents are ranked by their random odds divided by
the odds of their inclusion, ``(u / (1 - u)) / (p / (1 - p))``, and taken in that order until the source has its
words. The size of the sample is fixed, so the mix does not drift from its targets as independent draws would.

Long documents are likelier to be in the sample than short ones of their source, as a model learns more from one long
text than from as many words in scraps. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.running import total_before, unit_hash
from tablecraft.llm.staging import staged
from tablecraft.sources.tables import load

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """(``source``, ``rank``, ``source_size``, ``target``) from (``source``, ``size``).

    Sources are ranked by code point, null last, and take ``weights`` in turn. Targets share the total of all sizes
    by weight; a target stops at ``max_copies`` times its source's size and the excess is shared among the others by
    weight. With sources in order of size per weight, those that stop come first, which one running sum settles.
    """
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.array(*map(F.lit, weights))[(F.col("rank") - 1) % len(weights)]
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumns({"weight": turn, "limit": F.col("source_size") * max_copies}))
    left_over = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_fill), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_fill), F.lit(0.0))
    level = sources.withColumn("level", left_over / weight_left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    shared = level.withColumn("level", F.max(fits).over(everything))
    return shared.select("source", "rank", "source_size",
                         F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _order(doc_id: Column, seed: int) -> Column:
    return unit_hash(F.lit(seed), doc_id)


def _length_score(size: Column) -> Column:
    """From 0 for an empty document over 1/2 for one of its source's mean size towards 1."""
    return size / (size + F.col("mean_size"))


def inclusion_chance(size: Column) -> Column:
    """A document's chance to be in the sample, from its size and the columns of its source.

    ``chance`` is the share of the source's words that the sample takes. Documents deviate from it by their length; the
    deviations cancel out over the words of the source, so the expected words of the sample are what is wanted, and the
    result stays between 0 and 1 by itself.
    """
    chance = F.col("chance")
    return chance * (1 + (1 - chance) * (_length_score(size) - F.col("mean_score")))


def _odds(u: Column, size: Column) -> Column:
    """A document's random odds divided by the odds of its inclusion; null where the source takes no sample."""
    p = inclusion_chance(size)
    return F.when(F.col("chance") > 0, (u / (1 - u)) * ((1 - p) / p))


def _copies(u: Column, size: Column) -> Column:
    sampled = F.coalesce((_odds(u, size) <= F.col("cut")) & (size > 0), F.lit(False))
    return (F.col("certain") + sampled.cast("int")).cast("int")


def source_cuts(sizes: DataFrame, weights: tuple[float, ...], max_copies: int, seed: int) -> DataFrame:
    """How each source is taken, one row each: ``source_size`` and ``target`` in words, the ``certain`` copies of
    every document, what :func:`inclusion_chance` needs for another one, and the ``cut``: the largest ranking value that
    is still sampled.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` and is read several times.
    """
    targets = source_targets(sizes, weights, max_copies)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.floor(share + 1e-9)
    targets = targets.withColumns({"certain": certain, "chance": F.greatest(share - certain, F.lit(0.0))})
    with_words = sizes.where("size > 0")
    means = with_words.groupBy("source").agg(F.avg("size").alias("mean_size"))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    scores = (with_words.alias("d").join(means.alias("m"), same("d", "m")).groupBy("m.source", "mean_size")
              .agg((F.sum(F.col("size") * _length_score(F.col("size"))) / F.sum("size")).alias("mean_score")))
    targets = staged(targets.alias("t").join(scores.alias("s"), same("t", "s"), "left")
                     .select("t.*", "mean_size", "mean_score"), "targets")
    u = _order(F.col("doc_id"), seed)
    wanted = F.col("target") - F.col("certain") * F.col("source_size")
    # Odds as a number in [0, 1) that keeps their order and is about uniform within a source.
    scaled = F.col("odds") * F.col("chance") / (1 - F.col("chance"))
    ranked = staged(with_words.alias("d").join(targets.alias("t"), same("d", "t")).where("chance > 0")
                    .select("doc_id", "size", "rank", "chance", _odds(u, F.col("size")).alias("odds"), wanted.alias("wanted"))
                    .withColumn("place", scaled / (1 + scaled)), "ranked")
    ordered = total_before(ranked, "rank", "place", "size", ["odds", "doc_id", "size"], "before")
    cuts = (ordered.where(F.col("before") + F.col("size") / 2 <= F.col("wanted"))
            .groupBy("rank").agg(F.max("odds").alias("cut")))
    return staged(targets.join(cuts, "rank", "left").select(
        "source", "source_size", "target", "certain", "chance", "mean_size", "mean_score", "cut"), "cuts")


def _sizes(docs: DataFrame) -> DataFrame:
    return staged(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "sizes")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
             seed: int = 1) -> DataFrame:
    """How often each document is taken: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` of its
    source in words, ``copies`` and ``taken`` (words, repeats counted).

    A source misses its target by half a document at most. Documents without words are never sampled but keep the
    certain copies of their source. The same rows always give the same plan, and rows that share a ``doc_id`` are
    ranked alike. Null sources form one source.
    """
    sizes = _sizes(docs)
    cuts = source_cuts(sizes, weights, max_copies, seed)
    copies = _copies(_order(F.col("doc_id"), seed), F.col("size"))
    return (sizes.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
            .select("doc_id", "d.source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
        seed: int = 1) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as many times as :func:`plan_mix` takes it, columns unchanged.

    What decides on a row is its source's entry in a table with one row per source, so texts are not shuffled.
    """
    cuts = source_cuts(_sizes(docs), weights, max_copies, seed)
    rows = docs.select(F.struct("*").alias("row"))
    copies = _copies(_order(F.col("row.doc_id"), seed), F.col("size"))
    return (rows.withColumn("size", word_count(F.col("row.text")))
            .join(cuts, F.col("row.source").eqNullSafe(F.col("source"))).withColumn("copies", copies)
            .where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with source weights 5, 2 and 1 in turn, no document more than three times."""
    return plan_mix(load(spark, data_dir, "documents"))
