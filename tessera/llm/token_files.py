"""Token ids of a corpus in flat binary files with 64-bit document offsets.

A corpus is a set of shards in ascending order of document id. Each shard has three flat
little-endian files that can be memory-mapped:

* ``<shard>.ids``: the token ids of its documents one after another, 16-bit unsigned
  integers if the vocabulary allows it, else 32-bit;
* ``<shard>.offsets``: 64-bit positions of the documents within the shard, one more than
  there are documents;
* ``<shard>.docs``: 64-bit document ids.

The manifest, a DataFrame with a row per shard, gives each shard's base: how many ids lie
in the shards before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import id_and_text, written
from tessera.llm.tokens import encoder

NO_ID = -(2**63)
_SHARD = "shard string, first_id long, n_docs long, n_tokens long, width int"
_TOKENS_PER_BATCH = 1_000_000


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending order of id.

    Returns the manifest: ``shard`` (path without ending), ``first_id``, ``n_docs``,
    ``n_tokens``, ``width`` (bytes per id) and ``base``. ``folder`` must be shared by the
    cluster (any store that pyarrow can open). NULL texts are written as empty ones (the
    end id alone), equal ids stay side by side in text order, rows without an id come
    first, and an empty table gives an empty manifest. Every task attempt writes files of
    its own and only finished ones reach the manifest, so retries do no harm.
    """

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        width = 2 if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
        store, root = pafs.FileSystem.from_uri(folder)
        name = f"shard-{uuid.uuid4().hex}"
        ids_out = None
        doc_ids, lengths = [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            if ids_out is None:
                store.create_dir(root, recursive=True)
                ids_out = store.open_output_stream(f"{root}/{name}.ids")
            doc_ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
            end = np.array([end_id], dtype=f"<u{width}").tobytes()
            for text in batch.column(1):
                ids = words.encode(text.as_py()).astype(f"<u{width}")
                ids_out.write(ids.tobytes() + end)
                lengths.append(len(ids) + 1)
        if ids_out is None:
            return
        ids_out.close()
        all_ids = np.concatenate(doc_ids).astype("<i8")
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
        for ending, values in (("offsets", offsets), ("docs", all_ids)):
            with store.open_output_stream(f"{root}/{name}.{ending}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"shard": f"{folder}/{name}", "first_id": int(all_ids[0]), "n_docs": len(all_ids),
              "n_tokens": int(offsets[-1]), "width": width}],
            schema=pa.schema([("shard", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()),
                              ("n_tokens", pa.int64()), ("width", pa.int32())]),
        )

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = written(ordered.mapInArrow(write_shard, _SHARD), "token-shards")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(path: str, dtype: str) -> np.ndarray:
    store, name = pafs.FileSystem.from_uri(path)
    if store.type_name == "local":
        return np.memmap(name, dtype=dtype, mode="r")
    with store.open_input_file(name) as source:
        return np.frombuffer(source.read_buffer(), dtype=dtype)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the shards in ``manifest``, read from their files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (binary: little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                offsets, docs = _mapped(f"{row['shard']}.offsets", "<u8").astype("int64"), _mapped(f"{row['shard']}.docs", "<i8")
                ids = _mapped(f"{row['shard']}.ids", f"<u{row['width']}")
                at = 0
                while at < len(docs):
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _TOKENS_PER_BATCH, "right")) - 1)
                    part = offsets[at : to + 1]
                    data = ids[part[0] : part[-1]].astype("<u4")
                    bounds = ((part - part[0]) * 4).astype("int64")
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(docs[at:to], mask=np.asarray(docs[at:to] == NO_ID)),
                            pa.array(part[:-1] + row["base"]),
                            pa.array(np.diff(part)),
                            pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = to

    spread = manifest.select("shard", "width", "base").repartition(manifest.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
