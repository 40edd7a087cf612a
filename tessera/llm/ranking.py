"""Ranking documents for queries by the words they share, with exact whole-number scores.

A document is a vector of impacts, one for each word of a query that it holds, and a query is a
vector of word weights; the score is their product. Each task orders its documents by the length
of their vectors and searches them in buckets, longest first. A bucket whose longest vector
cannot reach a query's tenth best score (Cauchy-Schwarz) is skipped, and so are all after it.
Inside a bucket the heaviest words of the query are multiplied out and only the rest is bounded.
Whatever survives is scored exactly in integers.

Queries are read in blocks of bounded size, and every block is searched in all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEST = 10
# Queries and distinct words searched in one pass over the documents.
BLOCK_QUERIES, BLOCK_WORDS = 1000, 50_000
_BUCKET, _CELLS, _CHUNK, _HEAVIEST = 128, 4_000_000, 8 << 20, 4
_NO_ID = -(2**63)
# Words are runs of ASCII letters (in lower case), digits and all characters beyond ASCII.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_DOCUMENTS, _WORDS = -1, -2


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, repeats included."""
    return (text or "").encode().lower().translate(_WORD_BYTES).split()


@dataclass
class Queries:
    """A block of queries: their ids, the number of each distinct word, and each query's word counts."""

    places: list[int]
    ids: list[int | None]
    words: dict[bytes, int]
    counts: list[Counter]


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """Queries with words in blocks, read one partition at a time."""
    block = Queries([], [], {}, [])
    for place, row in enumerate(queries.toLocalIterator()):
        counts = Counter(words_of(row["text"]))
        if not counts:
            continue
        if len(block.ids) == BLOCK_QUERIES or block.ids and len(block.words) + len(counts) > BLOCK_WORDS:
            yield block
            block = Queries([], [], {}, [])
        block.places.append(place)
        block.ids.append(row["item_id"])
        block.counts.append(Counter({block.words.setdefault(w, len(block.words)): n for w, n in counts.items()}))
    if block.ids:
        yield block


def _chunks(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of some megabytes at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size > _CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _count_words(texts: list[str], words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text, and text, word and count of every word of ``words`` in a text."""
    lengths, found = [], []
    for i, text in enumerate(texts):
        own = words_of(text)
        lengths.append(len(own))
        numbers = np.array([w for w in map(words.get, own) if w is not None], dtype="int64")
        found.append(numbers + i * len(words))
    pairs, counts = np.unique(np.concatenate(found), return_counts=True)
    return np.array(lengths), pairs // len(words), pairs % len(words), counts


def _statistics(words: dict[bytes, int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, total = np.zeros(len(words), dtype="int64"), 0, 0
        for _, texts in _chunks(batches):
            lengths, _, word, _ = _count_words(texts, words)
            holding += np.bincount(word, minlength=len(words))
            documents += int((lengths > 0).sum())
            total += int(lengths.sum())
        held = np.flatnonzero(holding)
        yield pd.DataFrame({"word": [*held, _DOCUMENTS, _WORDS], "n": [*holding[held], documents, total]})

    return run


class _Query:
    """A query's weights, and its best documents in a task so far."""

    def __init__(self, counts: Counter, weights: np.ndarray, best: int):
        words = np.array(list(counts))
        weight = weights[words] * np.array(list(counts.values()))
        order = np.argsort(-weight, kind="stable")
        self.words, self.weight, self.best = words[order], weight[order], best
        self.length = math.sqrt(float((self.weight.astype("float64") ** 2).sum()))
        self.heavy, self.heavy_weight = self.words[:_HEAVIEST], self.weight[:_HEAVIEST]
        self.rest = math.sqrt(float((self.weight[_HEAVIEST:].astype("float64") ** 2).sum()))
        self.scores, self.docs, self.least = np.empty(0, dtype="int64"), np.empty(0, dtype="int64"), 0

    def search(self, impacts: np.ndarray, squares: np.ndarray, docs: np.ndarray) -> None:
        """Take in the documents of a bucket: a row of impacts, its squared length and an id each."""
        heavy = impacts[:, self.heavy]
        rest = np.sqrt(np.maximum(squares - (heavy.astype("float64") ** 2).sum(axis=1), 0))
        bound = heavy @ self.heavy_weight + self.rest * rest
        open_rows = np.flatnonzero(bound * (1 + 1e-9) + 1 >= self.least)
        scores = impacts[np.ix_(open_rows, self.words)] @ self.weight
        good = scores >= max(self.least, 1)
        if good.any():
            scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[open_rows[good]])
            first = np.lexsort((docs, -scores))[: self.best]
            self.scores, self.docs = scores[first], docs[first]
            self.least = int(self.scores[-1]) if len(first) == self.best else 0


def _search(block: Queries, weights: np.ndarray, documents: int, total: int, best: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = [_Query(counts, weights, best) for counts in block.counts]
        size = max(1, min(_BUCKET, _CELLS // len(block.words)))
        for ids, texts in _chunks(batches):
            lengths, text, word, count = _count_words(texts, block.words)
            relative = np.array([25 + 75 * n * documents // total for n in lengths.tolist()] if total else [25] * len(texts))
            impact = 1_000_000_000 * count // (1000 * count + 8 * relative[text])
            squares = np.bincount(text, impact.astype("float64") ** 2, minlength=len(texts))
            order = np.argsort(-squares, kind="stable")[: int((squares > 0).sum())]
            place = np.full(len(texts), -1)
            place[order] = np.arange(len(order))
            entries = np.argsort(place[text], kind="stable")
            row, word, impact = place[text][entries], word[entries], impact[entries]
            ids, open_queries = np.array(ids, dtype="int64")[order], queries
            for start in range(0, len(order), size):
                longest = math.sqrt(squares[order[start]]) * (1 + 1e-9)
                open_queries = [q for q in open_queries if q.length * longest + 1 >= q.least]
                if not open_queries:
                    break
                a, b = np.searchsorted(row, [start, start + size])
                docs = ids[start : start + size]
                impacts = np.zeros((len(docs), len(block.words)), dtype="int64")
                impacts[row[a:b] - start, word[a:b]] = impact[a:b]
                for query in open_queries:
                    query.search(impacts, squares[order[start : start + size]], docs)
        found = [
            (place, item, doc, score)
            for place, item, query in zip(block.places, block.ids, queries)
            for doc, score in zip(query.docs.tolist(), query.scores.tolist())
        ]
        yield pd.DataFrame(found, columns=["place", "item_id", "doc_id", "score"]).astype({"item_id": "Int64"})

    return run


def rank_documents(
    docs: DataFrame, queries: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``best`` documents of every query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A word weighs the more the fewer documents hold it, and counts less with every repeat and in
    long documents. Equal scores are ranked by ``doc_id``; only scores above 0 count, so a query
    can have fewer documents or, as a NULL or empty one, none. Documents of NULL hold no words, and
    one without an id counts as the smallest. Each repeated query or document counts as its own.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    asked = queries.select(F.col(query_id_col).cast("long").alias("item_id"), F.col(query_text_col).alias("text"))
    schema, found = "place long, item_id long, doc_id long, score long", []
    for block in _blocks(asked):
        counted = texts.select("doc_id", "text").mapInPandas(_statistics(block.words), "word long, n long")
        totals = {r["word"]: r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
        documents, total = totals.get(_DOCUMENTS, 0), totals.get(_WORDS, 0)
        weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(w, 0) + 1))) for w in range(len(block.words))], dtype="int64"
        )
        found.append(texts.mapInPandas(_search(block, weights, documents, total, best), schema))
    spark = docs.sparkSession
    results = reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)
    place = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    ranked = results.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")
