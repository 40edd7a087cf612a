"""Finding benchmark items inside documents.

Everything here is column expressions and joins. A window as long as an item is cut from a
document wherever the two share a run of five words: a window without such a run has no
shingle in common with the item and cannot be similar. Windows and items get SimHash
fingerprints of their words. These are cut into four blocks of bits, and items are indexed by
every value near each of their blocks, which finds every pair within 15 bits; the exact weighted similarity of their five-word shingles decides. Items of fewer
than five words are one shingle of all their words and are found word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written

SHINGLE = 5
RADIUS = 15
ITEM_SHINGLES_PER_PASS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty list for NULL or a text without any."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(split, "")


def _shingles(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``pos`` and ``shingle`` (hash) for every run of five words in ``words``."""
    runs = F.greatest(F.size("words") - SHINGLE + 1, F.lit(0))
    columns = [F.slice("words", i + 1, runs).alias(f"w{i}") for i in range(SHINGLE)]
    places = F.when(runs > 0, F.sequence(F.lit(0), runs - 1)).otherwise(F.array().cast("array<int>"))
    return (
        df.select(*keys, F.inline(F.arrays_zip(places.alias("pos"), *columns)))
        .select(*keys, "pos", F.xxhash64(*[f"w{i}" for i in range(SHINGLE)]).alias("shingle"))
    )


def _word_fingerprints(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and a 64-bit SimHash of ``words``, each word weighted by its length."""
    terms = df.select(*keys, F.explode("words").alias("word")).select(
        *keys, F.xxhash64("word").alias("h"), F.length("word").cast("long").alias("weight")
    )
    pair = F.lit((1 << 32) + 1)
    votes = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(pair) * F.col("weight")).alias(f"v{i}") for i in range(32)]
    summed = terms.groupBy(*keys).agg(F.sum("weight").alias("all"), *votes)
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"v{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"v{i}", 32)
        bits = bits.bitwiseOR(F.when(2 * low > F.col("all"), F.lit(1 << i)).otherwise(F.lit(0)))
        top = 1 << (32 + i) if i < 31 else -(1 << 63)
        bits = bits.bitwiseOR(F.when(2 * high > F.col("all"), F.lit(top)).otherwise(F.lit(0)))
    return summed.select(*keys, bits.alias("bits"))


# Of four blocks, one differs in at most a quarter of the radius.
_NEAR_MASKS = [m for m in range(1 << 16) if m.bit_count() <= RADIUS // 4]


def _blocks(bits: Column) -> Column:
    """The four 16-bit blocks as (number, value) in one integer each."""
    return F.array(*[F.shiftrightunsigned(bits, 16 * i).bitwiseAND(F.lit(0xFFFF)).cast("int") + (i << 16) for i in range(4)])


def _blocks_around(bits: Column) -> Column:
    """The blocks of all fingerprints that could lie within the radius: each block with up to three bits changed."""
    masks = F.split(F.lit(",".join(map(str, _NEAR_MASKS))), ",").cast("array<int>")
    return F.flatten(F.transform(_blocks(bits), lambda block: F.transform(masks, lambda mask: block.bitwiseXOR(mask))))


def _weighted_shingles(words: Column) -> Column:
    """Distinct five-word shingles of a short list of words, as texts."""
    runs = F.greatest(F.size(words) - SHINGLE + 1, F.lit(0))
    places = F.when(runs > 0, F.sequence(F.lit(1), runs)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, s: total + F.length(s))


def _find_short_items(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Items shorter than a shingle wherever a document has exactly their words; None without such items."""
    counts = {r["size"]: r["count"] for r in items.where(F.size("words") < SHINGLE).groupBy("size").count().collect()}
    found = None
    for size, count in sorted(counts.items()):
        names = [f"w{i}" for i in range(size)]
        wanted = items.where(F.col("size") == size).select("item_id", *[F.col("words")[i].alias(w) for i, w in enumerate(names)])
        last = F.size("words") - size
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        columns = [F.slice("words", i + 1, F.greatest(last + 1, F.lit(0))).alias(w) for i, w in enumerate(names)]
        runs = texts.select("doc_id", words_of(F.col("text")).alias("words"))
        runs = runs.select("doc_id", F.inline(F.arrays_zip(places.alias("start"), *columns)))
        passes = -(-count // ITEM_SHINGLES_PER_PASS)
        for n in range(passes):
            part = wanted.where(F.pmod(F.xxhash64(*names), F.lit(passes)) == n)
            hits = runs.join(F.broadcast(part), names).select("doc_id", "item_id", "start")
            found = hits if found is None else found.union(hits)
    if found is None:
        return None
    return found.groupBy("doc_id", "item_id").agg(F.min("start").alias("start"), F.lit(1.0).alias("similarity"))


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``start``, ``similarity``.

    ``start`` is the first word of the most similar window. Case, punctuation and white
    space are ignored. Each pair is returned once; equal items are all returned. NULL texts
    hold nothing, and items without words are never found. Items of fewer than five words are
    found where a document has exactly these words in a row.
    A pass over the documents serves a million shingles of the benchmark, which bounds what
    is broadcast; larger benchmarks take more passes.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    all_items = written(
        benchmark.select(F.col(item_col).alias("item_id"), words_of(F.col(item_text_col)).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("size", F.size("words")),
        "benchmark-items",
    )
    short = _find_short_items(texts, all_items)
    items = all_items.where(F.col("size") >= SHINGLE)
    places = written(_shingles(items, ["size"]).distinct(), "benchmark-shingles")
    passes = max(1, -(-places.count() // ITEM_SHINGLES_PER_PASS))
    runs = _shingles(texts.select("doc_id", words_of(F.col("text")).alias("words")), ["doc_id"])
    hits = None
    for n in range(passes):
        part = places.where(F.pmod(F.col("shingle"), F.lit(passes)) == n).withColumnRenamed("pos", "item_pos")
        found = runs.join(F.broadcast(part), "shingle")
        found = found.select("doc_id", "size", F.greatest(F.col("pos") - F.col("item_pos"), F.lit(0)).alias("start"))
        hits = found if hits is None else hits.union(found)
    windows = written(
        hits.distinct().groupBy("doc_id").agg(F.collect_set(F.struct("size", "start")).alias("windows")), "windows"
    )
    cut = written(
        texts.join(windows, "doc_id")
        .select("doc_id", words_of(F.col("text")).alias("all_words"), "windows")
        .select("doc_id", "all_words", F.inline("windows"))
        .withColumn("start", F.greatest(F.least(F.col("start"), F.size("all_words") - F.col("size")), F.lit(0)))
        .select("doc_id", "size", "start", F.slice("all_words", F.col("start") + 1, F.col("size")).alias("words"))
        .distinct(),
        "window-words",
    )
    keys = ["doc_id", "size", "start"]
    of_windows = _word_fingerprints(cut, keys).select(*keys, "bits", F.explode(_blocks(F.col("bits"))).alias("block"))
    of_items = _word_fingerprints(items, ["item_id", "size", "words"]).select(
        "item_id", "size", F.col("bits").alias("item_bits"), F.explode(_blocks_around(F.col("bits"))).alias("block")
    )
    near = (
        of_windows.join(of_items, ["size", "block"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .select(*keys, "item_id")
        .distinct()
    )
    item_shingles = items.select("item_id", _weighted_shingles(F.col("words")).alias("theirs"))
    both = near.join(cut, keys).join(item_shingles, "item_id").withColumn("own", _weighted_shingles(F.col("words")))
    similarity = _weight(F.array_intersect("own", "theirs")) / _weight(F.array_union("own", "theirs"))
    found = (
        both.withColumn("similarity", similarity)
        .where(F.col("similarity") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"), F.max("similarity").alias("similarity"))
    )
    return found if short is None else found.union(short)
