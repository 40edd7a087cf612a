"""Corpus jobs over a data folder: one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, jaccard_join, language, packing, pages, quality, ranking, repeats, secrets, token_files
from tessera.llm.common import in_fold, written
from tessera.session import work_dir
from tessera.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length in code points."""
    texts = pages.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how similar the passage is."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    statistics = quality.text_statistics(F.col("text"))
    docs = written(
        read_table(spark, data_dir, "documents").select(
            "doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), *[c.alias(n) for n, c in statistics.items()]
        ),
        "text-statistics",
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit_rules(docs.where(~F.col("held_out")).join(labels, "doc_id"), "quality", list(statistics))
    scored = docs.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written to binary token files and read back, with a checksum per document."""
    folder = work_dir(spark, "corpus", f"token-files-{uuid.uuid4().hex}")
    docs = read_table(spark, data_dir, "documents")
    manifest = token_files.write_token_files(docs, folder, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document and its number of similar documents."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a checksum of the rest."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of three common kinds, a checksum of their places, and all places."""

    def places(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    common = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(places(common), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what a corpus holds on its subject."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
