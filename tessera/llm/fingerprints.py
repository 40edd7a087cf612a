"""SimHash fingerprints of texts, and search for fingerprints within a Hamming radius.

Everything here is column expressions and joins. A term is a word with the word before it;
its hash votes on 128 bits with the word's length as weight, and a bit is set where most of
the weight votes for it. Two votes are counted in each 64-bit sum, 32 bits apart, so a text
needs 64 sums, whatever its length.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
_PAIR = (1 << 32) + 1


def fingerprint_texts(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (32 hex digits) of every row's whole text.

    ``keys`` must tell the rows apart. Equal texts have equal fingerprints. NULL counts as
    empty; all empty texts share one fingerprint. If the rows already lie together by some
    of the keys, no further shuffle happens; else one small row per text is shuffled.
    """
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+")
    terms = (
        docs.select(*keys, words.alias("_words"))
        .select(*keys, F.inline(F.arrays_zip(F.col("_words").alias("word"), F.concat(F.array(F.lit("")), "_words").alias("before"))))
        .select(
            *keys,
            F.xxhash64("word", "before").alias("_h0"),
            F.xxhash64("before", "word", F.lit(1)).alias("_h1"),
            (F.coalesce(F.length("word"), F.lit(0)) + 1).cast("long").alias("_weight"),
        )
    )
    votes = [
        F.sum(F.shiftrightunsigned(f"_h{half}", i).bitwiseAND(F.lit(_PAIR)) * F.col("_weight")).alias(f"_v{half}_{i}")
        for half in (0, 1)
        for i in range(32)
    ]
    summed = terms.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)
    return summed.select(*keys, F.concat(_half(0), _half(1)).alias("fingerprint"))


def _half(half: int) -> Column:
    """16 hex digits: bit i from the low count of sum i, bit 32 + i from its high count."""
    words = []
    for high in (True, False):
        word = F.lit(0).cast("long")
        for i in range(32):
            count = F.col(f"_v{half}_{i}")
            count = F.shiftrightunsigned(count, 32) if high else count.bitwiseAND(F.lit((1 << 32) - 1))
            word = word + F.when(2 * count > F.col("_all"), F.lit(1 << i)).otherwise(F.lit(0))
        words.append(F.lpad(F.lower(F.hex(word)), 8, "0"))
    return F.concat(*words)


def _part(fingerprint: Column, start: int, digits: int) -> Column:
    return F.conv(F.substring(fingerprint, start + 1, digits), 16, 10).cast("long")


def hamming(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum(
        (F.bit_count(_part(a, at, 8).bitwiseXOR(_part(b, at, 8))) for at in range(0, BITS // 4, 8)), F.lit(0)
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    return F.lit(1.0) - hamming(a, b) / F.lit(float(BITS))


def fingerprints_within(queries: DataFrame, fingerprints: DataFrame, radius: int = 6) -> DataFrame:
    """All pairs of a query and a stored fingerprint that differ in at most ``radius`` bits.

    Both tables need a ``fingerprint`` column; the result has the distinct pairs
    ``fingerprint``, ``near`` and ``distance``, and joins back to any ids. Fingerprints are
    cut into eight blocks of 16 bits. At most ``radius`` of them can differ, so every pair
    agrees on some choice of ``8 - radius`` blocks: one permuted table per choice, keyed by
    those blocks, finds it. Equal fingerprints are searched once. NULLs match nothing.
    """
    if not 0 <= radius <= 7:
        raise ValueError("radius must be 0 to 7")
    choices = list(combinations(range(8), 8 - radius))

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        block = [F.substring(F.col(name), 4 * b + 1, 4) for b in range(8)]
        keys = [F.concat(F.lit(f"{n}:"), *[block[b] for b in choice]) for n, choice in enumerate(choices)]
        return distinct.select(name, F.explode(F.array(*keys)).alias("key"))

    pairs = tables(queries, "fingerprint").join(tables(fingerprints, "near"), "key")
    found = pairs.withColumn("distance", hamming(F.col("fingerprint"), F.col("near"))).where(F.col("distance") <= radius)
    return found.select("fingerprint", "near", "distance").distinct()
