"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it takes every vector that points closely enough along it. Vectors that are close to each
other share filters, others hardly ever do, so only vectors that share one are compared. Filter directions are
structured: each is a pair of codewords, one for either half of the dimensions, after a random rotation. All
directions that a vector exceeds are then listed from the inner products with the codewords of both halves, without
visiting every direction. Filters with common codewords take much the same vectors, so they are spread over several
independent codes: a vector that one code hardly covers is covered by the others. There are more and narrower filters
the more vectors there are, so that a filter takes about as many vectors at any size, and each vector is in enough
filters to meet its neighbours.

Comparisons are exact: every link is a pair whose cosine was computed in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.components import connected_components
from tablecraft.llm.staging import staged
from tablecraft.sources.tables import load

MIN_COSINE = 0.95
#: Vectors that a filter takes on average.
FILTER_VECTORS = 64
#: Filters that a pair at the smallest cosine shares on average; few pairs share none.
SHARED_FILTERS = 14.0
#: Independent codes, each with its own rotation, that the filters are spread over.
CODES = 8
#: A filter with more vectors is compared in blocks of this size.
BLOCK = 512


def filters_per_vector(share: float, cosine: float) -> float:
    """How many filters a vector must be in to share ``SHARED_FILTERS`` with a vector at ``cosine``, when a filter
    takes the given share of all vectors. Projections on a direction are treated as normally distributed."""
    z = np.linspace(-9, 9, 36001)
    density = np.exp(-z * z / 2)
    tail = np.cumsum(density[::-1])[::-1] / density.sum()
    cut = int(np.searchsorted(-tail, -share))
    above = np.interp((z[cut] - cosine * z[cut:]) / math.sqrt(1 - cosine ** 2), z, tail)
    return SHARED_FILTERS / float((above * density[cut:]).sum() / density[cut:].sum())


@lru_cache(maxsize=8 * CODES)
def _code(dims: int, words: int, per_vector: float, number: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Codewords for both halves in the unrotated space, and the sum of inner products from which a filter takes a
    vector, set so that random vectors are in ``per_vector`` filters of this code on average."""
    random = np.random.default_rng([number, dims, words])
    rotation = np.linalg.qr(random.normal(size=(dims, dims)))[0]
    halves = []
    for part in (rotation[:dims // 2], rotation[dims // 2:]):
        code = random.normal(size=(words, len(part)))
        halves.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12) @ part)
    sample = random.normal(size=(64, dims))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    left, right = sample @ halves[0].T, np.sort(sample @ halves[1].T, axis=1)
    low, high = -2.0, 2.0
    for _ in range(40):
        middle = (low + high) / 2
        taken = sum(words - np.searchsorted(b, middle - a) for a, b in zip(left, right)).sum() / len(sample)
        low, high = (middle, high) if taken > per_vector else (low, middle)
    return halves[0], halves[1], low


def exceeded_filters(vectors: np.ndarray, words: int, per_vector: float) -> list[np.ndarray]:
    """The numbers of all filters that each unit vector exceeds, ``per_vector`` on average. Each code has ``words``
    codewords for either half."""
    rows, numbers = [], []
    for code in range(CODES):
        first, second, least = _code(vectors.shape[1], words, per_vector / CODES, code)
        left, right = vectors @ first.T, vectors @ second.T
        row, i = np.nonzero(left + right.max(axis=1, keepdims=True) >= least)
        pair, j = np.nonzero(right[row] >= (least - left[row, i])[:, None])
        rows.append(row[pair])
        numbers.append((code * words + i[pair]) * words + j)
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    found = np.concatenate(numbers)[order].astype(np.int64)
    return np.split(found, np.searchsorted(row[order], np.arange(1, len(vectors))))


def _with_filters(classes: DataFrame, words: int, per_vector: float) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.values.to_numpy()[lists.offsets[0].as_py():lists.offsets[-1].as_py()].astype(float)
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                for at in range(0, len(rows), 256):
                    some = rows[at:at + 256]
                    starts = np.cumsum(np.append(0, sizes))[some]
                    vectors = values[starts[:, None] + np.arange(dims)]
                    # Scaled first, so that squares neither overflow nor vanish.
                    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                    found = exceeded_filters(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), words, per_vector)
                    ends = pa.array(np.cumsum([0] + [len(f) for f in found]), pa.int32())
                    filters = pa.ListArray.from_arrays(ends, np.concatenate(found))
                    part = batch.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays([*part.columns, filters], names=[*batch.schema.names, "filters"])

    schema = f"class_id bigint, members bigint, embedding array<{_element(classes)}>, filters array<bigint>"
    return classes.select("class_id", "members", "embedding").mapInArrow(of_batches, schema)


def _element(classes: DataFrame) -> str:
    return classes.schema["embedding"].dataType.elementType.simpleString()


def _compare(ids: np.ndarray, members: np.ndarray, vectors: np.ndarray, filters: list[np.ndarray],
             blocks: np.ndarray, min_cosine: float) -> tuple[np.ndarray, ...] | None:
    """Compare the vectors of one filter (or of two of its blocks).

    Returns, for the vectors with links, the vectors they are linked to and the smallest id that their links reach
    here. A pair meets in each filter that it shares, so each time it counts by one over the number of these.
    """
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(linked, False)
    if blocks[0] != blocks[-1]:
        linked &= blocks[:, None] != blocks[None]
    rows = np.flatnonzero(linked.any(axis=1))
    if not len(rows):
        return None
    linked, members, ids = linked[np.ix_(rows, rows)], members[rows], ids[rows]
    _, number = np.unique(np.concatenate([filters[r] for r in rows]), return_inverse=True)
    holds = np.zeros((len(rows), number.max() + 1), dtype=np.float32)
    holds[np.repeat(np.arange(len(rows)), [len(filters[r]) for r in rows]), number] = 1
    links = np.where(linked, members[None] / np.maximum(holds @ holds.T, 1), 0).sum(axis=1)
    reached = ids.copy()
    while True:
        least = np.minimum(reached, np.where(linked, reached[None], np.iinfo(np.int64).max).min(axis=1))
        if (least == reached).all():
            return ids, links, reached
        reached = least


def _links(cells: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the rows of each cell (``dims``, ``filter``, ``low``, ``high``), which lie together in a partition."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.table(batch)])
            keys = np.column_stack([held[c].to_numpy() for c in ("dims", "filter", "low", "high")])
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if len(edges):
                yield from found(held.slice(0, edges[-1]), np.append(0, edges))
                held = held.slice(edges[-1])
        if held is not None:
            yield from found(held, np.array([0, held.num_rows]))

    def found(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, members, block = (table[c].to_numpy() for c in ("class_id", "members", "block"))
        vectors, filters = table["embedding"].combine_chunks(), table["filters"].combine_chunks()
        flat, several = vectors.flatten().to_numpy(), filters.flatten().to_numpy()
        at = np.append(0, np.cumsum(vectors.value_lengths().to_numpy()))
        of = np.append(0, np.cumsum(filters.value_lengths().to_numpy()))
        results = []
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                order = a + np.argsort(block[a:b], kind="stable")
                dims = at[a + 1] - at[a]
                one = _compare(ids[order], members[order], flat[at[a]:at[b]].reshape(-1, dims)[order - a].astype(float),
                               [several[of[i]:of[i + 1]] for i in order], block[order], min_cosine)
                if one:
                    results.append(one)
        if results:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*results)],
                                             names=["class_id", "links", "reached"])

    return cells.mapInArrow(of_partition, "class_id bigint, links double, reached bigint")


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, one of them not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector (``vec_id``, ``embedding``): ``vec_id``, ``n_links`` (other vectors at ``min_cosine`` or
    more), ``component_id`` (the smallest ``vec_id`` reachable over links) and ``kept`` (whether that is its own).

    Equal vectors form one class, which is compared once. Vectors that are null or zero or have null or non-finite
    components link with nothing, nor do vectors of different length. Each link found is exact; a pair right at
    ``min_cosine`` is missed with a probability of about 1% among millions of vectors, less among fewer, and closer
    pairs are missed more rarely. That holds from about 16 dimensions on; of vectors with only two or three, many pairs
    are missed.

    Rows that share a ``vec_id`` or have none are vectors of their own. A null is never a component's id unless none of
    its vectors has one; then all of them are kept.
    """
    # The constant comes first, so that vectors with the same first hash don't have the same second one too.
    same = [F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")]
    usable = _usable(vectors["embedding"])
    rows = vectors.select("vec_id", *[F.when(usable, h).alias(f"h{i}") for i, h in enumerate(same)],
                          F.when(usable, F.col("embedding")).alias("embedding"))
    classes = staged(rows.where("h0 IS NOT NULL").groupBy("h0", "h1")
                     .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("members"),
                          F.first("embedding").alias("embedding"))
                     .withColumn("class_id", F.monotonically_increasing_id()), "vectors")
    count = max(1, classes.count())
    share = min(0.1, FILTER_VECTORS / count)
    per_vector = filters_per_vector(share, min_cosine)
    words = math.ceil(math.sqrt(per_vector / share / CODES))
    taken = staged(_with_filters(classes, words, per_vector), "filters")
    members = taken.select("*", F.size("embedding").alias("dims"), F.explode("filters").alias("filter"))
    large = (members.groupBy("dims", "filter").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
             .select("dims", "filter", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.hash("class_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (members.join(large, ["dims", "filter"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", block).withColumn("other", other)
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .select("dims", "filter", "low", "high", "block", "class_id", "members", "embedding", "filters"))
    keys = ["dims", "filter", "low", "high"]
    found = staged(_links(cells.repartition(*keys).sortWithinPartitions(*keys), min_cosine), "vector-links")
    links = found.groupBy("class_id").agg(F.round(F.sum("links")).cast("long").alias("links"))
    reached = connected_components(found.select("class_id", "reached")).toDF("class_id", "group")
    firsts = (classes.select("class_id", "first_id").join(reached, "class_id").groupBy("group")
              .agg(F.min("first_id").alias("group_id")))
    decided = (classes.select("h0", "h1", "class_id", "members", "first_id").join(links, "class_id", "left")
               .join(reached.join(firsts, "group"), "class_id", "left")
               .select("h0", "h1", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("group_id", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(decided, ["h0", "h1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def run_vector_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings at a cosine of 0.95 or more."""
    return link_vectors(load(spark, data_dir, "embeddings"))
