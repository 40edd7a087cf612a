"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams (1 to 4 letters, blended) that
occur in both, normalised by how many each has: presence counts, not frequency, so neither
a repeated phrase nor a text's length decides. A ridge classifier per language is fitted on
the kernel's Nyström features. Since the kernel is linear in the presence vectors, landmarks
and classifiers fold into one weight matrix, and a batch of texts is scored by one matrix
product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform

BUCKETS = 2**15
LONGEST = 4
UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_TEXTS_PER_PRODUCT = 64


def present_ngrams(text: str | None) -> np.ndarray:
    """Hash buckets of the letter n-grams in ``text``, repeats included; empty without a letter.

    Letters are compared in lower case; everything between words counts as one space.
    """
    words = _NOT_LETTERS.sub(" ", text or "").strip().lower()
    if not any(map(str.isalpha, words)):  # numerals such as ½ are neither letters nor digits
        return np.empty(0, dtype="int64")
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype("uint32")
    found, gram = [], np.zeros(len(codes), dtype="uint32")
    for n in range(1, LONGEST + 1):
        gram = gram[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
        mixed = gram * np.uint32(0x9E3779B1)
        found.append((mixed >> np.uint32(17)).astype("int64"))
    return np.concatenate(found)


def presence(texts: list[str | None]) -> np.ndarray:
    """A row per text with 1 for each n-gram bucket that occurs, scaled to unit length."""
    out = np.zeros((len(texts), BUCKETS), dtype="float32")
    for row, text in zip(out, texts):
        row[present_ngrams(text)] = 1
    size = out.sum(axis=1, keepdims=True)
    return out / np.sqrt(np.maximum(size, 1))


@dataclass
class LanguageModel:
    """Languages and, per language, a weight for each n-gram bucket."""

    languages: list[str]
    weights: np.ndarray


def fit(
    docs: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    id_col: str = "doc_id",
    per_language: int = 400,
    landmarks: int = 256,
    ridge: float = 0.1,
    seed: int = 7,
) -> LanguageModel:
    """Fit on about ``per_language`` rows of each label, picked by a hash of the id.

    Rows without a label or a letter are ignored; without any labelled row every text is
    undetermined later. The bound holds at every corpus size.
    """
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(label_col).alias("label"), F.col(text_col).alias("text"), uniform(seed, "language", F.col(id_col)).alias("draw")
    )
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype="float32"))
    languages = sorted(counts)
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, per_language / counts[k])])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [np.packbits(presence([t])[0] > 0).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "draw": batch["draw"], "bits": bits})

    sample = (
        labelled.where(F.col("draw") < share[F.col("label")])
        .mapInPandas(encode, "label string, draw double, bits binary")
        .toPandas()
        .sort_values(["draw", "label"])
    )
    def rows(which: np.ndarray) -> np.ndarray:
        x = np.stack([np.unpackbits(np.frombuffer(b, dtype="uint8")) for b in sample["bits"].iloc[which]]).astype("float32")
        return x / np.sqrt(x.sum(axis=1, keepdims=True))

    y = (sample["label"].to_numpy()[:, None] == np.array(languages)[None, :]).astype("float64")
    everyone = np.arange(len(sample))
    marks = rows(np.linspace(0, len(sample) - 1, min(landmarks, len(sample))).astype(int))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype("float64"))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    kernel = np.concatenate([rows(part) @ marks.T for part in np.array_split(everyone, -(-len(sample) // 200))])
    features = kernel @ root
    balance = 1 / y.sum(axis=0)[y.argmax(axis=1)][:, None]
    gram = features.T @ (features * balance) + ridge / len(sample) * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (y * balance))
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype("float32"))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) appended, from the text alone.

    Whole texts are read. A text that is NULL, empty or has no letter gets ``und`` and the
    score 0; of equal scores the first language by name wins.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(kept).schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = np.array([*shared.value.languages, UNDETERMINED]), shared.value.weights
        for batch in batches:
            best, scores = [], []
            texts = batch.column(text_col)
            for at in range(0, len(texts), _TEXTS_PER_PRODUCT):
                rows = presence(texts.slice(at, _TEXTS_PER_PRODUCT).to_pylist())
                votes = np.maximum(rows @ weights, 1e-9)
                known = (rows.any(axis=1)) & (votes.shape[1] > 0)
                top = votes.argmax(axis=1) if votes.shape[1] else np.zeros(len(rows), dtype=int)
                share = votes[np.arange(len(rows)), top] / votes.sum(axis=1) if votes.shape[1] else np.zeros(len(rows))
                best.append(np.where(known, top, len(languages) - 1))
                scores.append(np.where(known, share, 0.0))
            if best:
                found = [pa.array(languages[np.concatenate(best)].tolist(), pa.string()), pa.array(np.concatenate(scores), pa.float64())]
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *found], names=[*kept, "lang_pred", "score"])

    return docs.mapInArrow(score, schema)
