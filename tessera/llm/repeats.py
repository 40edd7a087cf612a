"""Removing passages that already occur in an earlier document, byte by byte.

A passage counts as repeated if it is at least ``shortest`` (50) bytes long and also occurs
in a document with a smaller id. Comparing every such string of a corpus would multiply its
size, so the work goes from cheap to exact:

1. Every string of 50 bytes holds an *anchor*, 16 bytes picked by their hash alone, so equal
   strings hold equal anchors. Anchors meet by their hash. Where their surroundings (34 bytes
   on either side) are equal as well, the later document's are repeated as a whole.
2. Only anchors that meet in different surroundings, at the ends of passages, are compared
   byte by byte: an enhanced suffix array of the surroundings is scanned with a stack for its
   common-prefix intervals. Intervals whose members differ in the byte before them are the
   maximal repeats, each with all its occurrences.
3. The repeated ranges return to their documents and are cut out.

Texts travel compressed, in shards of documents dealt by a hash of the id.
"""

from __future__ import annotations

import functools
import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written
from tessera.llm.shingles import mix

SHORTEST, ANCHOR = 50, 16
_REACH = SHORTEST - ANCHOR
_NO_ID = -(2**63)
_FACTOR = 0xD1342543DE82EF95
_BYTES = mix(np.arange(1, 257, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15))
_PACKED = "kind int, at int, data binary"
_ARROW_PACKED = pa.schema({"kind": pa.int32(), "at": pa.int32(), "data": pa.binary()})
_SURE, _ASKED = 0, 1
# Surroundings whose suffixes are sorted at a time; a suffix array takes some 10 KB for each.
_QUOTES = 2_000
_TEXT_CHUNK = 2_000_000


def _packed(*arrays: np.ndarray) -> bytes:
    return zlib.compress(pickle.dumps(arrays, protocol=5), 1)


def _unpacked(rows: pd.Series) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*(pickle.loads(zlib.decompress(r)) for r in rows))]


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, modulo 2**64."""
    factors = [np.full(n, f % 2**64, dtype="uint64") for f in (_FACTOR, pow(_FACTOR, -1, 2**64))]
    for f in factors:
        f[0] = 1
    return np.cumprod(factors[0]), np.cumprod(factors[1])


def _slide(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = least(values[:-reach], values[reach:]), 2 * reach
    return least(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a text's anchors, their hashes and hashes of their surroundings."""
    raw = np.frombuffer(text, dtype="uint8")
    if len(raw) < SHORTEST:
        return np.empty(0, dtype="int64"), np.empty(0, dtype="uint64"), np.empty(0, dtype="uint64")
    up, down = _powers(1 << max(16, len(raw).bit_length()))
    sums = np.concatenate([np.zeros(1, dtype="uint64"), np.cumsum(_BYTES[raw] * up[: len(raw)])])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(raw) - ANCHOR + 1])
    width = SHORTEST - ANCHOR + 1
    pad = np.zeros(width - 1, dtype="uint64")
    lowest = np.concatenate([pad, _slide(hashes, width, np.minimum), pad])
    at = np.flatnonzero(_slide(lowest, width, np.maximum) == hashes)
    start, end = np.maximum(at - _REACH, 0), np.minimum(at + SHORTEST, len(raw))
    around = mix((sums[end] - sums[start]) * down[start] + (at - start).astype("uint64"))
    return at, hashes[at], around


def _shard_of(doc: np.ndarray, shards: int) -> np.ndarray:
    return (mix(doc.astype("int64").view("uint64")) % np.uint64(shards)).astype("int64")


def _dealt(kind: int, at: np.ndarray, *arrays: np.ndarray) -> list[tuple[int, int, bytes]]:
    """One packed row for each value of ``at``."""
    order = np.argsort(at, kind="stable")
    bounds = np.flatnonzero(np.diff(at[order], prepend=-1))
    return [(kind, int(at[part[0]]), _packed(*(a[part] for a in arrays))) for part in np.split(order, bounds[1:]) if len(part)]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["kind", "at", "data"])


def _surroundings(doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of whole surroundings; the text's own end is applied when they are cut."""
    return doc, np.maximum(at - _REACH, 0).astype("int32"), (at + SHORTEST).astype("int32")


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and UTF-8 texts of ``batches`` (``doc_id``, ``text``), some megabytes at a time.

    Texts are read one by one from the batch, so that a task never holds all of them twice.
    """
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_buffer().to_pybytes())
            size += len(texts[-1])
            if size >= _TEXT_CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _find_anchors(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _in_parts(batches):
            found = [anchors(text) for text in texts]
            doc = np.repeat(np.array(ids, dtype="int64"), [len(f[0]) for f in found])
            at, hashes, around = (np.concatenate(p) for p in zip(*found))
            del found
            # Of equal anchors in equal surroundings only the first document's need to travel.
            order = np.lexsort((doc, around, hashes))
            same = np.zeros(len(order), dtype=bool)
            same[1:] = (np.diff(hashes[order]) == 0) & (np.diff(around[order]) == 0)
            head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
            later = np.zeros(len(order), dtype=bool)
            later[order] = doc[order] > doc[order[head]]
            rows = _dealt(_SURE, _shard_of(doc[later], shards), *_surroundings(doc[later], at[later]))
            own = ~later
            bucket = (hashes[own] % np.uint64(shards)).astype("int64")
            rows = [(k, -1 - a, d) for k, a, d in rows] + _dealt(_ASKED, bucket, hashes[own] // np.uint64(shards), around[own], doc[own], at[own].astype("int32"))
            yield pa.RecordBatch.from_pandas(_frame(rows), _ARROW_PACKED, preserve_index=False)

    return run


def _meet(shards: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Anchors of one bucket: sure ranges, and those to be compared byte by byte."""
        bucket = int(group["at"].iloc[0])
        if bucket < 0:
            return group.assign(at=-1 - group["at"])
        hashes, around, doc, at = _unpacked(group["data"])
        order = np.lexsort((doc, around, hashes))
        hashes, around, doc, at = hashes[order], around[order], doc[order], at[order]
        new_hash = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        new_class = new_hash | np.concatenate([[True], around[1:] != around[:-1]])
        head = np.maximum.accumulate(np.where(new_class, np.arange(len(doc)), 0))
        later = doc > doc[head]
        starts = np.flatnonzero(new_hash)
        several = np.add.reduceat(new_class.astype("int64"), starts) > 1
        several &= np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
        asked = several[np.cumsum(new_hash) - 1] & ~later
        rows = _dealt(_SURE, _shard_of(doc[later], shards), *_surroundings(doc[later], at[later]))
        buckets = np.full(int(asked.sum()), bucket, dtype="int32")
        return _frame(rows + _dealt(_ASKED, _shard_of(doc[asked], shards), doc[asked], at[asked], buckets))

    return run


def _quote(asked: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
    """The surroundings of the anchors asked for, sent to the anchors' buckets."""
    if not len(asked):
        return _frame([])
    doc, at, bucket = _unpacked(asked["data"])
    order = np.lexsort((at, doc))
    doc, at, bucket = doc[order], at[order], bucket[order]
    quotes = np.zeros((len(doc), SHORTEST + _REACH), dtype="uint8")
    start = np.maximum(at - _REACH, 0)
    texts, last, raw = dict(zip(docs["doc_id"], docs["packed"])), None, b""
    for i, (d, s, a) in enumerate(zip(doc.tolist(), start.tolist(), at.tolist())):
        if d != last:
            last, raw = d, np.frombuffer(zlib.decompress(texts[d]), dtype="uint8")
        quote = raw[s : a + SHORTEST]
        quotes[i, : len(quote)] = quote + 1  # no UTF-8 byte is 255, so 0 marks the end
    return _frame(_dealt(_ASKED, bucket.astype("int64"), doc, start, at, quotes))


def common_prefix_intervals(lcp: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Intervals (length, first, last) of sorted suffixes that share a prefix of this length.

    ``lcp[i]`` is the common prefix of suffixes ``i - 1`` and ``i``; a stack holds the
    intervals still open. Only prefixes of at least ``shortest`` bytes are returned.
    """
    out, stack = [], []
    for i, common in enumerate([*lcp.tolist()[1:], 0], start=1):
        first = i - 1
        while stack and stack[-1][0] > common:
            length, first = stack.pop()
            out.append((length, first, i - 1))
        if common >= shortest and (not stack or stack[-1][0] < common):
            stack.append((common, first))
    return out


def maximal_repeats(quotes: np.ndarray, shortest: int = SHORTEST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Maximal repeats among short texts: length, and row and column of every occurrence.

    ``quotes`` has a text per row, of bytes plus one, padded with zeros. A repeat is maximal
    if neither the bytes after its occurrences nor those before are all equal; the start of a
    text differs from everything.
    """
    long_enough = quotes[:, shortest - 1 :] != 0
    row, column = np.nonzero(long_enough)
    if not len(row):
        return
    width = quotes.shape[1]
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(quotes, ((0, 0), (0, width))), width, axis=1)
    # Strings that occur once cannot repeat: their hashes are looked up before anything is sorted.
    weights = _powers(1 << 16)[0][:shortest]
    sums = np.zeros(len(row), dtype="uint64")
    for i in range(shortest):
        sums += _BYTES[quotes[row, column + i]] * weights[i]
    _, inverse, count = np.unique(sums, return_inverse=True, return_counts=True)
    row, column = row[count[inverse] > 1], column[count[inverse] > 1]
    if not len(row):
        return
    suffixes = np.ascontiguousarray(windows[row, column])
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    row, column, suffixes = row[order], column[order], suffixes[order]
    differ = (suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == 0)
    lcp = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), width)])
    before = np.where(column > 0, quotes[row, np.maximum(column - 1, 0)], 0)
    changes = np.cumsum(np.concatenate([[True], (before[1:] != before[:-1]) | (before[1:] == 0)]))
    for length, first, last in common_prefix_intervals(lcp, shortest):
        if changes[last] > changes[first]:
            yield length, row[first : last + 1], column[first : last + 1]


def _by_anchor(quotes: np.ndarray, column: np.ndarray) -> list[np.ndarray]:
    """Rows of ``quotes`` in parts of about ``_QUOTES``; equal anchors, at ``column``, stay together."""
    keys, rows = np.zeros(len(quotes), dtype="uint64"), np.arange(len(quotes))
    for i in range(ANCHOR):
        keys = keys * np.uint64(_FACTOR) + _BYTES[quotes[rows, column + i]]
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    first = np.maximum.accumulate(np.where(new, rows, 0))
    return np.split(order, np.flatnonzero(np.diff(first // _QUOTES)) + 1)


def _later_ranges(doc: np.ndarray, quotes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every range of ``quotes`` that a smaller document's repeat covers.

    Repeats lie inside and across each other, far more of them than there are texts. They are
    joined as they are found, so that only their outlines are held.
    """
    edges = np.zeros((len(quotes), quotes.shape[1] + 1), dtype="int32")
    for length, row, column in maximal_repeats(quotes):
        later = doc[row] > doc[row].min()
        edges[row[later], column[later]] += 1
        edges[row[later], column[later] + length] -= 1
    covered = np.pad(np.cumsum(edges, axis=1, dtype="int32") > 0, ((0, 0), (1, 0)))
    row, start = np.nonzero(covered[:, 1:] & ~covered[:, :-1])
    return row, start, np.nonzero(covered[:, :-1] & ~covered[:, 1:])[1]


def _compare(shards: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Ranges of one bucket's surroundings that an earlier document holds too."""
        doc, start, at, quotes = _unpacked(group["data"])
        parts = []
        for part in _by_anchor(quotes, at - start):
            row, first, last = _later_ranges(doc[part], quotes[part])
            row = part[row]
            parts.append((doc[row], (start[row] + first).astype("int32"), (start[row] + last).astype("int32")))
        spans = [np.concatenate(p) for p in zip(*parts)]
        return _frame(_dealt(_SURE, _shard_of(spans[0], shards), *spans))

    return run


def _cut(spans: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
    """Every document of a shard without its repeated ranges."""
    doc, start, end = _unpacked(spans["data"]) if len(spans) else [np.empty(0, dtype="int64")] * 3
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype("int64"), end[order].astype("int64")
    rows = []
    for own, text in zip(docs["doc_id"], docs["packed"]):
        raw = zlib.decompress(text)
        a, b = np.searchsorted(doc, [own, own + 1]) if own < 2**63 - 1 else (np.searchsorted(doc, own), len(doc))
        reach = np.minimum(np.maximum.accumulate(end[a:b]), len(raw)) if b > a else end[:0]
        opens = np.flatnonzero(np.concatenate([[True], start[a + 1 : b] > reach[:-1]])) if b > a else []
        runs = [(int(start[a + i]), int(reach[j - 1])) for i, j in zip(opens, [*opens[1:], b - a])]
        kept, at = [], 0
        for first, last in runs:
            kept.append(raw[at:first])
            at = last
        rows.append((own, len(raw), [{"start": s, "end": e} for s, e in runs], b"".join([*kept, raw[at:]])))
    return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out of every text the bytes that a smaller document's text repeats.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal cut ranges, in bytes of the
    UTF-8 text) and ``kept`` (the bytes left, joined). Ranges are judged on the input texts,
    so the first document of a group of copies stays whole. NULL texts are empty; texts under
    50 bytes stay as they are; a row without an id counts as the smallest. Ids must be unique.
    """
    spark = docs.sparkSession
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _in_parts(batches):
            doc = np.array(ids, dtype="int64")
            packed = pa.array([zlib.compress(t, 1) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(_shard_of(doc, shards).astype("int32")), pa.array(doc), packed], ["shard", "doc_id", "packed"])

    packed = texts.mapInArrow(pack, "shard int, doc_id long, packed binary").groupBy("shard")
    met = written(
        texts.mapInArrow(_find_anchors(shards), _PACKED).groupBy("at").applyInPandas(_meet(shards), _PACKED), "anchors"
    )
    quotes = met.where(F.col("kind") == _ASKED).groupBy("at").cogroup(packed).applyInPandas(_quote, _PACKED)
    ends = written(quotes.groupBy("at").applyInPandas(_compare(shards), _PACKED), "repeat-ends")
    spans = met.where(F.col("kind") == _SURE).union(ends)
    cut = spans.groupBy("at").cogroup(packed).applyInPandas(
        _cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))
