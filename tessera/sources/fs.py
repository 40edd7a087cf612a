"""Small file-system helpers over Hadoop's FileSystem, so paths work on any cluster store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file whole (fails if it already exists).

    The text is written under another name and renamed, so a stop never leaves half a file.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    draft = p.suffix(f".{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Text describing every file under ``paths``: name, size and modification time."""
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            s = it.next()
            parts.append(f"{s.getPath().toString()}|{s.getLen()}|{s.getModificationTime()}")
    return "\n".join(sorted(parts))
