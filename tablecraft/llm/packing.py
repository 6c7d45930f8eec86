"""Packing tokenised documents into sequences of fixed length.

Documents are tokenised, ended with an end-of-text id, and cut only where they exceed a sequence. The pieces are then
packed by hierarchical best fit: every task packs its share of the pieces, largest first, each into the fullest
sequence that still has room. Nearly full sequences are done. The others become items of the next round, in which
fewer tasks pack them again, until one task holds all that is left or packing gains nothing more. The first round packs
the pieces as they lie in their files, so only what is left of it is ever shuffled, and a task packs a bounded number
of items at a time.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.staging import staged
from tablecraft.sources.tables import load

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Items, and bytes of them, that one task packs at a time.
TASK_ITEMS = 50_000
TASK_BYTES = 1 << 24
#: The filled share at which a sequence is done.
NEARLY_FULL = 0.995

#: How the byte-level vocabulary splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that the vocabulary takes as one token wherever it stands.
_WHOLE = {"<|endoftext|>": 50256}
_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_ARROW = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


@lru_cache(maxsize=1)
def _encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=_WHOLE)


def default_vocabulary() -> str:
    """The rank file of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def cut_pieces(docs: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
               with_ids: bool = False) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before it),
    ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    Only documents longer than ``tokens`` are cut, into pieces of that length; the first may be shorter. A null text
    is empty, so its only piece is the end id. ``vocabulary`` is a path that every worker can open.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary).encode_to_numpy
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, ids_of = [], []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                    first = len(ids) % tokens or tokens
                    edges = [0, *range(first, len(ids) + 1, tokens)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                        if with_ids:
                            ids_of.append(ids[a:b].astype("int32"))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _ARROW)]
                if with_ids:
                    ends = np.cumsum([0] + [len(i) for i in ids_of]).astype("int32")
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids_of)))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = _PIECE + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(of_batches, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``sizes``, largest first, each into the fullest bin with room. Returns each item's bin and its offset.

    The bins with a given room are kept in a list for that room, and the rooms in use as the bits of one number, so
    the smallest room that suffices is found without a search.
    """
    bins = np.empty(len(sizes), dtype=np.int64)
    offsets = np.empty(len(sizes), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, count = capacity, count, count + 1
        bins[i], offsets[i] = at, capacity - room
        room -= size
        if room:
            with_room[room].append(at)
            rooms |= 1 << room
    return bins, offsets


def _packed(table: pa.Table, capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack the items of a table: ``filled`` and ``members``, whose ``offset`` becomes that in the new bin."""
    lists, sizes = table["members"].combine_chunks(), table["filled"].to_numpy()
    bins, offsets = best_fit(sizes, capacity)
    order = np.lexsort((offsets, bins))
    held = lists.value_lengths().to_numpy()
    starts, counts = (np.cumsum(held) - held)[order], held[order]
    # Positions of the members of all items, bin by bin.
    first = np.append(0, np.cumsum(counts))
    moved = lists.flatten().take(pa.array(np.arange(first[-1]) + np.repeat(starts - first[:-1], counts)))
    columns = {f.name: moved.field(i) for i, f in enumerate(moved.type)}
    columns["offset"] = pa.array(columns["offset"].to_numpy() + np.repeat(offsets[order], counts))
    members = pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
    ends = first[np.append(np.flatnonzero(np.diff(bins[order], prepend=-1)), len(order))]
    filled = np.bincount(bins, weights=sizes).astype(np.int64)
    result = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), members)
    for at in range(0, len(filled), 1024):
        yield pa.RecordBatch.from_arrays([pa.array(filled[at:at + 1024]), result.slice(at, 1024)],
                                         names=["filled", "members"])


def _pack_round(items: DataFrame, capacity: int, task_items: int) -> DataFrame:
    """Pack the items of each partition, ``task_items`` at a time."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= task_items or sum(b.nbytes for b in held) >= TASK_BYTES:
                yield from _packed(pa.Table.from_batches(held), capacity)
                held = []
        if sum(b.num_rows for b in held):
            yield from _packed(pa.Table.from_batches(held), capacity)

    return items.mapInArrow(of_partition, items.schema)


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, task_items: int = TASK_ITEMS,
         nearly_full: float = NEARLY_FULL) -> DataFrame:
    """Pack pieces into sequences: ``filled``, the tokens of a sequence, and ``members``, its pieces in order.

    ``pieces`` has a ``length`` from 1 to ``tokens`` and any other columns; a member has all of them and its
    ``offset``. The members of a sequence lie side by side from offset 0.
    """
    member = F.struct(*pieces.columns, F.lit(0).cast("long").alias("offset"))
    left = pieces.select(F.col("length").alias("filled"), F.array(member).alias("members"))
    done, tasks, count = [], None, None
    while True:
        bins = staged(_pack_round(left.repartition(tasks) if tasks else left, tokens, task_items), "bins")
        left = bins.where(F.col("filled") < nearly_full * tokens)
        before, count = count, left.count()
        if not count or tasks == 1 or (before and count > 0.99 * before):
            return reduce(DataFrame.union, [*done, bins])
        done.append(bins.where(F.col("filled") >= nearly_full * tokens))
        tasks = math.ceil(count / task_items)


def _sequences(docs: DataFrame, vocabulary: str | None, tokens: int, end_id: int, with_ids: bool) -> DataFrame:
    """Packed documents, each sequence with the number of its first piece."""
    pieces = cut_pieces(docs, vocabulary or default_vocabulary(), tokens, end_id, with_ids)
    # Numbered as they are written, and packed in a job of its own: a task then runs one Python worker, not two.
    pieces = staged(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    packed = pack(pieces.where(F.col("length") < tokens), tokens).select("members")
    # A piece as long as a sequence is one already.
    alone = F.array(F.struct(*pieces.columns, F.lit(0).cast("long").alias("offset"))).alias("members")
    members = packed.union(pieces.where(F.col("length") == tokens).select(alone))
    return members.select(F.col("members")[0]["piece_id"].alias("sequence_id"), "members")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document lies: the columns of :func:`cut_pieces`, ``sequence_id`` and ``offset``.

    Rows that repeat a ``doc_id`` are documents of their own.
    """
    sequences = _sequences(docs, vocabulary, tokens, end_id, with_ids=False)
    return sequences.select("sequence_id", F.inline("members")).select(
        *[field.split()[0] for field in _PIECE.split(", ")], "sequence_id", "offset")


def packed_sequences(docs: DataFrame, vocabulary: str | None = None, tokens: int = SEQUENCE_TOKENS,
                     end_id: int = END_ID) -> DataFrame:
    """The training sequences: ``sequence_id``, ``doc_ids`` in order, ``lengths`` of their pieces and ``input_ids``."""
    sequences = _sequences(docs, vocabulary, tokens, end_id, with_ids=True)
    return sequences.select("sequence_id", F.col("members.doc_id").alias("doc_ids"),
                            F.col("members.length").alias("lengths"), F.flatten("members.ids").alias("input_ids"))


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(load(spark, data_dir, "documents"))
