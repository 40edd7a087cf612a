"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator works on, as ``doc_id`` (long) and ``text`` (NULL read as empty)."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    Cuts the lineage: later stages reread the files instead of recomputing, also after
    an executor is lost. Every call writes a folder of its own.
    """
    path = work_dir(df.sparkSession, "corpus", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bits of a membership filter, and of each of its parts: 16 MB in all.
_FILTER_BITS, _PART_BITS = 2**27, 2**15


def _maybe_among(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_among``: false only if their ``key`` is surely not in ``members``.

    The members' hashes set bits in a table of at most 16 MB, which is broadcast. Rows so stay
    where they are, whatever the number of members.
    """
    bit = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(_FILTER_BITS))
    part, place = F.floor(bit / _PART_BITS).cast("int"), (bit % _PART_BITS).cast("int")
    bits = members.select(part.alias("_part"), place.alias("_place")).groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    placed = rows.withColumns({"_part": part, "_place": place}).join(F.broadcast(bits), "_part", "left")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    among = F.coalesce(F.getbit(byte, F.col("_place") % 8) == 1, F.lit(False))
    return placed.withColumn("_among", among).drop("_part", "_place", "_bits")


def rows_of(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``members`` by ``key``; only rows that may have a partner are shuffled."""
    return _maybe_among(rows, members, key).where("_among").drop("_among").join(members, key)


def rows_without(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``members``; only rows that may be are shuffled."""
    marked = _maybe_among(rows, members, key)
    kept = marked.where("_among").join(members.select(key), key, "left_anti").select(rows.columns)
    return marked.where("not _among").select(rows.columns).unionAll(kept)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True for rows whose crc32 of the key's text leaves the remainder ``fold``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
