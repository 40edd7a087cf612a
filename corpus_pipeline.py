"""From raw documents to training sequences, in stages that can each be rerun.

Every stage takes what the one before kept and returns a table with the columns of
``documents``, except for the last, which returns packed token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, jaccard_join, language, packing, repeats
from tessera.llm.common import rows_without, written
from tessera.sources.tables import read_table

FEWEST_LEAKED_WORDS = 8


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing ``lang`` is filled in.

    Without any labelled text to learn from, all texts with a letter are kept as they are.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every near-duplicate class.

    Texts without words, NULL included, are copies of each other.
    """
    classes = jaccard_join.similar_documents(docs)
    others = written(classes.where(F.col("doc_id") != F.col("class_id")).select("doc_id"), "near-duplicates")
    return rows_without(docs, others, "doc_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those that held nothing else go."""
    # A cut can split a character, whose rest becomes a replacement character and is dropped.
    # Those of the text itself stand aside meanwhile, as a code point that no text uses.
    marked = docs.withColumn("text", F.replace("text", F.lit("\ufffd"), F.lit("\ufdd0")))
    cut = repeats.remove_repeats(marked).where((F.length("kept") > 0) | (F.col("n_bytes") == 0))
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    text = F.when(F.size("removed") > 0, whole).otherwise(F.col("kept").cast("string"))
    text = F.replace(text, F.lit("\ufdd0"), F.lit("\ufffd"))
    texts = cut.select("doc_id", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    return docs.drop("text", "n_chars").join(texts, "doc_id").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of eight words or more.

    Shorter items are names and common phrases, which do not tell that a document holds a test.
    """
    items = read_table(spark, data_dir, "benchmark")
    long_enough = items.where(F.size(decontamination.words_of(F.col("text"))) >= FEWEST_LEAKED_WORDS)
    leaks = written(decontamination.find_items(docs, long_enough).select("doc_id").distinct(), "leaks")
    return rows_without(docs, leaks, "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, path, end_id=2, capacity=1024), capacity=1024)


STAGES = [
    ("language", keep_identified),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
