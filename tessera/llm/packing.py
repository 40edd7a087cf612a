"""Packing documents into training sequences of a fixed number of tokens.

Best-fit decreasing over the whole corpus: pieces are placed from the longest to the
shortest, each into the open sequence with the least room that still holds it. A piece's
length is all that its place depends on, and there are at most ``capacity`` lengths. So the
placement is worked out once from the number of pieces of each length, with sequences of
equal room held together, and Spark then looks up the place of every piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import id_and_text, written
from tessera.llm.tokens import encoder

_PIECES = "doc_id long, piece int, start long, length long, ids binary, block int, nth long"


class RoomTree:
    """Segment tree over room sizes: finds the least room that holds a piece in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least open room of at least ``length``, None if there is none."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


@dataclass
class Placement:
    """Pieces ``first`` and later of one length: ``each`` per sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> tuple[list[Placement], int]:
    """Place ``counts[length]`` pieces of every length; also returns the number of sequences.

    Gives what placing the pieces one by one gives: once a piece lies in the tightest
    sequence, that sequence is the tightest for the next piece of the same length too, so
    each sequence takes as many of them as fit before the next one is looked at.
    """
    tree, open_runs, plan, used = RoomTree(capacity), {}, [], 0

    def put_back(room: int, first: int, n: int) -> None:
        if n and room:
            open_runs.setdefault(room, []).append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        left, placed = counts[length], 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room, sequence = capacity, used
                n = -(-left // (capacity // length))
                used += n
            else:
                sequence, n = open_runs[room].pop()
                if not open_runs[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(n, left // each)
            if full:
                plan.append(Placement(length, placed, each, sequence, capacity - room))
                put_back(room - each * length, sequence, full)
                placed, left = placed + full * each, left - full * each
            if left and full < n:
                plan.append(Placement(length, placed, left, sequence + full, capacity - room))
                put_back(room - left * length, sequence + full, 1)
                placed, left, full = placed + left, 0, full + 1
            put_back(room, sequence + full, n - full)
    return plan, used


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's ids with ``end_id`` appended, cut into pieces of at most ``capacity``.

    Only longer documents are cut, and only their first piece may be shorter than
    ``capacity``. Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit) and the piece's place among those of its length in its
    block of rows (``block``, ``nth``). The result is written to the work folder.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block = encoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype="int64")
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([words.encode(text.as_py()), end])
                start, stop, piece = 0, (len(ids) - 1) % capacity + 1, 0
                while start < len(ids):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, ids[start:stop].tobytes(), block, int(seen[length])))
                    seen[length] += 1
                    start, stop, piece, size = stop, stop + capacity, piece + 1, size + length
                if size > 2_000_000:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return written(id_and_text(docs, id_col, text_col).mapInArrow(cut, _PIECES), "pieces")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
    names = ("doc_id", "piece", "start", "length", "ids", "block", "nth")
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=list(names))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset`` there.

    ``pieces`` has ``length`` (1 to ``capacity``), ``block`` and ``nth`` as from
    :func:`token_pieces`; its other columns are kept. The driver sees one count per length.
    An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    of_block = written(pieces.groupBy("block", "length").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in of_block.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan, _ = best_fit_decreasing(counts, capacity)
    places: dict[int, list[tuple]] = {}
    for p in plan:
        places.setdefault(p.length, []).append((p.first, p.each, p.sequence, p.offset))
    lookup = spark.createDataFrame(
        list(places.items()), "length long, places array<struct<first: long, each: long, sequence: long, offset: long>>"
    )
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        of_block.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    ranked = pieces.join(bases, ["block", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    ranked = ranked.join(F.broadcast(lookup), "length")
    at = ranked.withColumn("place", F.expr("element_at(filter(places, p -> p.first <= rank), -1)"))
    within = F.col("rank") - F.col("place.first")
    return at.select(
        *[pieces[c] for c in pieces.columns if c not in ("block", "nth")],
        (F.col("place.sequence") + F.floor(within / F.col("place.each"))).cast("long").alias("sequence_id"),
        (F.col("place.offset") + within % F.col("place.each") * F.col("length")).cast("long").alias("offset"),
    )
