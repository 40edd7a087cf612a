"""Joining documents whose sets of word shingles have a high Jaccard similarity.

Candidates come from chosen paths. In every run, a set picks a few of its own shingles at
random, and below each of them a few again, three levels deep; the draws depend only on the
path and the shingle, so similar sets walk the same paths and meet in the buckets at their
ends, while sets that share little part ways. Twelve runs find over 99% of the pairs right at
the threshold, and nearly all closer ones.

Within a bucket, short sketches are compared with a few leaders to gather what might be
similar into groups. Large buckets are gathered in parts, whose leaders are then compared
across each two parts. Exact similarities are then computed inside each group, block by block,
so every link counts although no list of all pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import rows_of, written
from tessera.llm.components import connected_components
from tessera.llm.shingles import mix, shingle_hashes

RUNS, LEVELS, SKETCH = 12, 3, 64
# Most texts, and most shingles in all, of a block that is compared at once.
BLOCK, BLOCK_SHINGLES = 3000, 2_000_000
BUCKET_PART = 20_000
_ALL = np.uint64(2**64 - 1)
_SEEDS = mix(np.arange(1, RUNS + 1, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = mix(np.arange(1, SKETCH + 1, dtype="uint64") * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
_SLICE = 50_000
_DESCRIBED = pa.schema(
    {"doc_id": pa.int64(), "digest": pa.binary(), "shingles": pa.int64(), "paths": pa.list_(pa.int64()), "sketch": pa.binary()}
)


def chosen_paths(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """Ends of the paths that a set takes in all runs.

    A shingle is picked with probability 1 / (threshold x set size), so sets at the threshold
    share one pick per step on average and paths neither die out nor multiply.
    """
    paths = _SEEDS
    limit = np.uint64(min(2.0**64 - 2048, 2.0**64 / (threshold * max(1, len(shingles)))))
    for _ in range(LEVELS):
        found = []
        for at in range(0, len(shingles), _SLICE):
            drawn = mix(shingles[None, at : at + _SLICE] ^ paths[:, None])
            path, shingle = np.nonzero(drawn <= limit)
            found.append(mix(drawn[path, shingle] + paths[path]))
        paths = np.concatenate(found) if found else paths[:0]
    return np.unique(paths)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """64 minimum hashes of 16 bits: the share of equal ones estimates the similarity."""
    least = np.full(SKETCH, _ALL)
    for at in range(0, len(shingles), _SLICE):
        least = np.minimum(least, (shingles[None, at : at + _SLICE] * _FACTORS[:, None]).min(axis=1))
    return (mix(least) >> np.uint64(48)).astype("uint16")


def _describe(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                s = shingle_hashes(text.as_py())
                digest = np.array([mix(s).sum(dtype="uint64"), mix(s ^ _ALL).sum(dtype="uint64")]).tobytes()
                paths = chosen_paths(s, threshold).astype("int64")
                rows.append((doc_id, digest, len(s), paths, sketch(s).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _DESCRIBED.types)], schema=_DESCRIBED)

    return run


def _gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that hold together whatever might be similar in each bucket.

    Rows come sorted by bucket. A row close to a leader is linked to it and forgotten; others
    become leaders. By the triangle inequality of the Jaccard distance, two similar rows are
    both linked to the leader that either of them is close to. Leaders that are already held
    together count as one, so a row adds a single link however many of them are like it.
    In a bucket of several parts, every leader is also linked to itself, with its place.
    """
    bucket, leaders, names, held = None, np.empty((8, SKETCH), dtype="uint16"), [], np.empty(0, dtype="int64")
    for batch in batches:
        out = []
        for path, parts, salt, doc, own in zip(*[batch[c] for c in ("path", "parts", "salt", "doc", "sketch")]):
            own = np.frombuffer(own, dtype="uint16")
            if (path, salt) != bucket:
                bucket, names, held = (path, salt), [], held[:0]
            equal = (leaders[: len(names)] == own).mean(axis=1) if names else np.empty(0)
            groups = np.unique(held[equal >= 0.4])
            out += [(doc, names[g], path, 0, 0) for g in groups]
            if len(groups) > 1:
                held[np.isin(held, groups)] = groups[0]
            if not (equal >= 0.8).any():
                if len(names) == len(leaders):
                    leaders = np.concatenate([leaders, np.empty_like(leaders)])
                leaders[len(names)] = own
                held = np.append(held, groups[0] if len(groups) else len(names))
                names.append(doc)
                if parts > 1:
                    out.append((doc, doc, path, parts, salt))
        yield pd.DataFrame(out, columns=["a", "b", "path", "parts", "salt"], dtype="int64")


def _gather_across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the leaders of two parts of a bucket.

    Rows come sorted by bucket, parts and side. Two similar rows lie close to a leader of their
    own part each, so these two leaders are similar enough to be linked here.
    """
    bucket, leaders, names, held = None, np.empty((8, SKETCH), dtype="uint16"), [], np.empty(0, dtype="int64")
    for batch in batches:
        out = []
        for path, first, second, side, doc, own in zip(*[batch[c] for c in ("path", "first", "second", "side", "doc", "sketch")]):
            own = np.frombuffer(own, dtype="uint16")
            if (path, first, second) != bucket:
                bucket, names, held = (path, first, second), [], held[:0]
            if not side:
                if len(names) == len(leaders):
                    leaders = np.concatenate([leaders, np.empty_like(leaders)])
                leaders[len(names)] = own
                names.append(doc)
                continue
            if len(held) != len(names):
                held = np.arange(len(names))
            groups = np.unique(held[(leaders[: len(names)] == own).mean(axis=1) >= 0.4]) if names else held
            out += [(doc, names[g]) for g in groups]
            if len(groups) > 1:
                held[np.isin(held, groups)] = groups[0]
        yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _candidate_links(meeting: DataFrame, sketches: DataFrame, part_size: int) -> DataFrame:
    """Links (``a``, ``b``) that hold together whatever might be similar in the buckets.

    ``meeting`` has a row for each ``path`` and ``doc`` in it, with the bucket's ``count``.
    """
    parts = (F.col("count") / F.lit(part_size)).cast("int") + 1
    rows = meeting.join(sketches, "doc").select("path", "doc", "sketch", parts.alias("parts"), F.pmod(F.xxhash64("doc"), parts).alias("salt"))
    gathered = written(
        rows.repartition("path", "salt")
        .sortWithinPartitions("path", "salt", "doc")
        .mapInPandas(_gather, "a long, b long, path long, parts long, salt long"),
        "bucket-links",
    )
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    leaders = gathered.where("parts > 1").select("path", F.col("a").alias("doc"), "salt", others).where("other != salt")
    sides = leaders.join(sketches, "doc").select(
        "path", F.least("salt", "other").alias("first"), F.greatest("salt", "other").alias("second"),
        (F.col("salt") > F.col("other")).cast("int").alias("side"), "doc", "sketch",
    )
    across = (
        sides.repartition("path", "first", "second")
        .sortWithinPartitions("path", "first", "second", "side", "doc")
        .mapInPandas(_gather_across, "a long, b long")
    )
    return gathered.select("a", "b").distinct().union(across)


def common_shingles(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each of ``sets`` shares with each of ``others``."""
    n = len(sets)
    owner = np.repeat(np.arange(n + len(others)), [len(s) for s in [*sets, *others]])
    _, shingle, count = np.unique(np.concatenate([*sets, *others]), return_inverse=True, return_counts=True)
    order = np.argsort(shingle, kind="stable")
    owner, count_of = owner[order], count[shingle[order]]
    common = np.zeros((n, len(others)), dtype="float32")
    for size in range(2, 9):
        rows = owner[count_of == size].reshape(-1, size)
        for i in range(size):
            for j in range(i + 1, size):
                cross = (rows[:, i] < n) & (rows[:, j] >= n)
                np.add.at(common, (rows[cross, i], rows[cross, j] - n), 1)
    frequent = count_of > 8
    owner, column = owner[frequent], np.cumsum(np.diff(shingle[order][frequent], prepend=-1) > 0) - 1
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = (column >= at) & (column < at + 2048)
        held = np.zeros((n + len(others), 2048), dtype="float32")
        held[owner[part], column[part] - at] = 1
        common += held[:n] @ held[n:].T
    return common


def _compare(threshold: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Exact links between two blocks of a group (or within one): count per row, and a star."""
        left, right = group[group["side"] == 0], group[group["side"] == 1]
        within = group["first"].iloc[0] == group["second"].iloc[0]
        right = left if within else right
        a, b = ([np.frombuffer(s, dtype="uint64") for s in side["shingles"]] for side in (left, right))
        if not a or not b:
            return pd.DataFrame({"doc": group["doc"], "links": 0, "low": group["doc"]})
        common = common_shingles(a, b)
        size_a, size_b = np.array([len(s) for s in a]), np.array([len(s) for s in b])
        linked = common >= threshold * (size_a[:, None] + size_b[None, :] - common) - 1e-3
        if within:
            np.fill_diagonal(linked, False)
        ids_a, ids_b = left["doc"].to_numpy(), right["doc"].to_numpy()
        counts = [(linked @ right["copies"].to_numpy()), (linked.T @ left["copies"].to_numpy())]
        labels_a, labels_b = ids_a.copy(), ids_b.copy()
        while True:
            low_a = np.minimum(labels_a, np.where(linked, labels_b[None, :], np.iinfo("int64").max).min(axis=1))
            low_b = low_a if within else np.minimum(labels_b, np.where(linked, low_a[:, None], np.iinfo("int64").max).min(axis=0))
            if (low_a == labels_a).all() and (low_b == labels_b).all():
                break
            labels_a, labels_b = low_a, low_b
        sides = [(ids_a, counts[0], labels_a)] + ([] if within else [(ids_b, counts[1], labels_b)])
        return pd.concat([pd.DataFrame({"doc": i, "links": c.astype("int64"), "low": low}) for i, c, low in sides])

    return run


def _block_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every document once for each pair of blocks that its own block takes part in."""
    # Some hundred documents at a time bound the memory that their shingles take.
    for batch in (b[at : at + 500] for b in batches for at in range(0, len(b), 500)):
        rows = []
        for component, doc, copies, blocks, text in zip(*[batch[c] for c in ("component", "doc", "copies", "blocks", "text")]):
            own, shingles = int(mix(np.array([doc], dtype="uint64"))[0] % np.uint64(blocks)), shingle_hashes(text).tobytes()
            rows += [(component, min(own, b), max(own, b), int(own > b), doc, copies, shingles) for b in range(blocks)]
        yield pd.DataFrame(rows, columns=["component", "first", "second", "side", "doc", "copies", "shingles"])


def similar_documents(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Near-duplicate classes of documents by their distinct five-word shingles.

    Returns, for every row, ``doc_id``, ``class_id`` (the smallest id that it is linked to,
    directly or through others) and ``n_links`` (other documents of at least ``threshold``
    similarity, copies included). Case, punctuation and white space are ignored. A text of
    fewer than five words is one shingle; texts without words, NULL included, are copies of
    each other. Ids must be unique.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = written(
        texts.mapInArrow(_describe(threshold), "doc_id long, digest binary, shingles long, paths array<long>, sketch binary"), "sketches"
    )
    same = described.groupBy("digest").agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies"), F.min("shingles").alias("shingles"))
    same = written(same, "copies")
    distinct = described.join(same.select(F.col("doc").alias("doc_id")), "doc_id").select(F.col("doc_id").alias("doc"), "paths", "sketch")
    steps = distinct.select("doc", F.explode("paths").alias("path"))
    shared = steps.groupBy("path").count().where("count > 1")
    meeting = written(steps.join(shared, "path"), "buckets")
    groups = connected_components(_candidate_links(meeting, distinct.select("doc", "sketch"), BUCKET_PART))
    groups = written(groups.select(F.col("node").alias("doc"), "component"), "groups")
    sized = groups.join(same.select("doc", "copies", "shingles"), "doc")
    blocks_of = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = sized.groupBy("component").agg(F.greatest(blocks_of, F.lit(1)).alias("blocks"))
    members = written(sized.drop("shingles").join(sizes, "component"), "members")
    blocks = rows_of(texts.withColumnRenamed("doc_id", "doc"), members, "doc").mapInPandas(
        _block_rows, "component long, first int, second int, side int, doc long, copies long, shingles binary"
    )
    compared = written(
        blocks.groupBy("component", "first", "second").applyInPandas(_compare(threshold), "doc long, links long, low long"), "links"
    )
    classes = connected_components(compared.select(F.col("doc").alias("a"), F.col("low").alias("b")))
    counts = compared.groupBy("doc").agg(F.sum("links").alias("links")).join(classes.withColumnRenamed("node", "doc"), "doc", "left")
    of_copies = same.join(counts, "doc", "left").select(
        "digest",
        F.coalesce("component", "doc").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return described.select("doc_id", "digest").join(of_copies, "digest").select("doc_id", "class_id", "n_links")
