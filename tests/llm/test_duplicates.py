import hashlib
import pickle
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa

import corpus_pipeline

from tessera.llm import decontamination, jaccard_join, repeats, succession
from tessera.llm.decontamination import find_items
from tessera.llm.fingerprints import fingerprint_texts, fingerprints_within, likeness
from tessera.llm.components import connected_components
from tessera.llm.jaccard_join import _block_rows, _candidate_links, similar_documents, sketch
from tessera.llm.shingles import shingle_hashes
from tessera.llm.common import rows_of, rows_without
from tessera.llm.repeats import ANCHOR, SHORTEST, _by_anchor, _compare, _unpacked, anchors, common_prefix_intervals, maximal_repeats, remove_repeats
from pyspark.sql import functions as F


def sentences(draw, n):
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n))


def edited(draw, text, edits):
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = "changed" + str(draw.randrange(1000))
    return " ".join(words)


def corpus():
    draw = random.Random(5)
    texts = [sentences(draw, draw.choice([3, 40, 200])) for _ in range(60)]
    texts += [edited(draw, texts[i % 8], i % 4) for i in range(80)]
    texts += [texts[3] + " " + texts[9], texts[3].upper(), None, "", None, "a", "A!", "same " * 300]
    return list(enumerate(texts))


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_similar_documents_equal_brute_force(spark):
    rows = corpus()
    sets = [shingles(t) for _, t in rows]
    links = [[j for j in range(len(rows)) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(rows))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("path", F.lit(1))
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_documents(docs).collect()}
    assert got == {i: (label[i], len(links[i])) for i in range(len(rows))}
    assert similar_documents(docs.limit(0)).count() == 0


def test_similar_texts_in_different_parts_of_a_bucket_are_linked(spark):
    draw = random.Random(5)
    shared = sentences(draw, 60)
    texts = [f"{shared} {sentences(draw, 140)}" for _ in range(30)]
    rows = [(2 * i + k, sketch(shingle_hashes(t + " end" * k)).tobytes()) for i, t in enumerate(texts) for k in (0, 1)]
    sketches = spark.createDataFrame(rows, "doc long, sketch binary")
    meeting = sketches.select("doc", F.lit(1).cast("long").alias("path"), F.lit(len(rows)).cast("long").alias("count"))
    links = _candidate_links(meeting, sketches, part_size=12)
    group = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert all(group[2 * i] == group[2 * i + 1] for i in range(len(texts))) and len(set(group.values())) > 20


def test_removed_repeats_equal_brute_force(spark):
    rows = corpus() + [(500, "é" * 80), (501, "xé" + "é" * 60), (502, "z" * 300)]
    seen, expected = {}, {}
    for i, text in rows:
        raw, gone = (text or "").encode(), set()
        for at in range(len(raw) - 49):
            if seen.setdefault(raw[at : at + 50], i) < i:
                gone.update(range(at, at + 50))
        expected[i] = bytes(b for at, b in enumerate(raw) if at not in gone)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", F.lit("x"))
    got = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    assert {i: bytes(r["kept"]) for i, r in got.items()} == expected
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"]) for r in got.values())
    assert remove_repeats(docs.limit(0)).count() == 0


def test_maximal_repeats_hold_all_occurrences():
    texts = [b"xabcdy", b"zabcdw", b"qabcdy", b"abab"]
    quotes = np.zeros((4, 6), dtype="uint8")
    for i, t in enumerate(texts):
        quotes[i, : len(t)] = np.frombuffer(t, dtype="uint8") + 1
    found = set()
    for length, row, column in maximal_repeats(quotes, 2):
        found.add((texts[row[0]][column[0] : column[0] + length], tuple(sorted(zip(row.tolist(), column.tolist())))))
    assert (b"abcd", ((0, 1), (1, 1), (2, 1))) in found and (b"abcdy", ((0, 1), (2, 1))) in found
    assert (b"ab", ((0, 1), (1, 1), (2, 1), (3, 0), (3, 2))) in found
    assert not any(text in (b"bcd", b"cd", b"abc") for text, _ in found)
    assert common_prefix_intervals(np.array([0, 3, 5, 3, 0, 4]), 3) == [(5, 1, 2), (3, 0, 3), (4, 4, 5)]


def test_fingerprints_follow_texts(spark, odd_docs):
    rows = {r["doc_id"]: r["fingerprint"] for r in fingerprint_texts(odd_docs, ["doc_id"]).collect()}
    assert rows[1] == rows[5] and rows[2] == rows[3] and len(rows) == odd_docs.count() and all(len(f) == 32 for f in rows.values())
    near = spark.createDataFrame([(rows[4], rows[9], rows[1])], "a string, b string, c string")
    close, far = near.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert close > 0.95 and 0.3 < far < 0.7


def test_fingerprints_within_radius_equal_brute_force(spark):
    draw = random.Random(2)
    prints = [draw.getrandbits(128) for _ in range(20)]
    for _ in range(200):
        value = draw.choice(prints[:20])
        for bit in draw.sample(range(128), draw.randint(0, 9)):
            value ^= 1 << bit
        prints.append(value)
    df = spark.createDataFrame([(f"{p:032x}",) for p in prints] + [(None,)], "fingerprint string")
    got = {(r["fingerprint"], r["near"]): r["distance"] for r in fingerprints_within(df.limit(120), df, radius=5).collect()}
    expected = {(f"{a:032x}", f"{b:032x}"): (a ^ b).bit_count() for a in prints[:120] for b in prints if (a ^ b).bit_count() <= 5}
    assert got == expected


def test_blocks_meet_for_every_fingerprint_within_the_radius(spark):
    draw = random.Random(6)
    rows = []
    for n in range(400):
        bits, changed = draw.getrandbits(64), draw.sample(range(64), decontamination.RADIUS if n < 300 else 32)
        other = bits ^ sum(1 << b for b in changed)
        rows.append((n < 300, *[v - (1 << 64) if v >> 63 else v for v in (bits, other)]))
    df = spark.createDataFrame(rows, "near boolean, a long, b long")
    met = F.arrays_overlap(decontamination._blocks(F.col("a")), decontamination._blocks_around(F.col("b")))
    got = df.select("near", met.alias("met")).collect()
    assert all(r["met"] for r in got if r["near"]) and sum(r["met"] for r in got if not r["near"]) < 30


def test_groups_of_long_texts_are_compared_in_small_blocks(spark, monkeypatch):
    draw = random.Random(12)
    texts = [sentences(draw, 400) for _ in range(3)]
    rows = [(10 * g + i, edited(draw, text, i)) for g, text in enumerate(texts) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted(map(tuple, jaccard_join.similar_documents(docs).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 900)
    assert sorted(map(tuple, jaccard_join.similar_documents(docs).collect())) == want
    assert {c for _, c, _ in want} == {0, 10, 20}


def test_next_texts_and_edits_equal_brute_force(spark):
    """Ids lie in a run, far away and below zero; groups are smaller than the table."""
    draw = random.Random(9)
    ids = [-(10**15), *range(100, 400), 7 * 10**17]
    texts = {i: None if i % 50 == 0 else sentences(draw, draw.randint(0, 30)) for i in ids}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = succession.with_next_text(df, rows_per_group=20)
    assert rows.groupBy("grp").count().agg(F.max("count")).first()[0] <= 45
    following = dict(zip(ids, ids[1:] + ids[:1]))
    got = succession.follow_edits(rows, F.concat("text", "next_text")).collect()
    assert sorted(r["doc_id"] for r in got) == ids
    prints = {r["doc_id"]: r["fingerprint"] for r in got}
    for r in got:
        own, after = texts[r["doc_id"]] or "", texts[following[r["doc_id"]]] or ""
        assert r["n_chars"] == len(own)
        assert r["edited_sha256"] == hashlib.sha256((own + after).encode()).hexdigest()
        differing = (int(r["fingerprint"], 16) ^ int(prints[following[r["doc_id"]]], 16)).bit_count()
        assert r["near_next"] == 1 - differing / 128
        assert after or r["near_edited"] == 1


def test_next_text_of_one_or_no_document(spark):
    df = spark.createDataFrame([(5, "alone")], "doc_id long, text string")
    assert [(r["doc_id"], r["next_text"]) for r in succession.with_next_text(df).where("not carried").collect()] == [(5, "alone")]
    assert succession.follow_edits(succession.with_next_text(df.limit(0)), F.col("text")).count() == 0


def test_benchmark_items_are_found_in_documents(spark):
    draw = random.Random(8)
    items = [(i, sentences(draw, draw.randint(20, 50))) for i in range(12)] + [(90, None), (91, "two words"), (92, "")]
    items.append((50, items[3][1]))
    rows = [(i, sentences(draw, 300)) for i in range(30)] + [(40, None), (41, ""), (42, items[5][1].upper() + "!")]
    for i in range(10):
        rows[i] = (i, rows[i][1][:400] + ", " + items[i][1].replace(" ", "\n") + ". " + rows[i][1][400:])
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_items(docs.withColumn("size", F.lit(1)), benchmark).collect()}
    assert got == {(i, i) for i in range(10)} | {(3, 50), (42, 5)}
    assert find_items(docs, benchmark.limit(0)).count() == 0 and find_items(docs.limit(0), benchmark).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = [(1, "Paris"), (2, "blue whale"), (3, "the blue whale"), (4, "one two three four"), (5, "?!"), (6, "Blue, whale!")]
    rows = [(1, "See the BLUE\nwhale, a blue whale."), (2, "paris"), (3, "one two three five four"), (4, "comparison"), (5, None), (6, "one, two, three, four")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, find_items(docs, benchmark).collect()))
    assert got == [(1, 2, 2, 1.0), (1, 3, 1, 1.0), (1, 6, 2, 1.0), (2, 1, 0, 1.0), (6, 4, 0, 1.0)]


def test_equal_anchors_are_compared_together():
    rng = np.random.default_rng(3)
    quotes = rng.integers(1, 255, (30_000, 84), dtype="uint8")
    column, kind = rng.integers(0, 35, len(quotes)), rng.integers(0, 900, len(quotes))
    texts = rng.integers(1, 255, (900, ANCHOR), dtype="uint8")
    for i in range(ANCHOR):
        quotes[np.arange(len(quotes)), column + i] = texts[kind, i]
    parts = _by_anchor(quotes, column)
    assert len(parts) > 1 and sorted(np.concatenate(parts)) == list(range(len(quotes)))
    assert sum(len(set(kind[part])) for part in parts) == len(set(kind))


def test_different_surroundings_of_anchors_have_different_hashes():
    raw = np.random.default_rng(0).integers(32, 127, 10_000_000, dtype="uint8")
    _, hashes, around = anchors(raw.tobytes())
    assert len(np.unique(around)) == len(np.unique(hashes)) == len(around) > 400_000


def test_rows_are_split_by_members_without_moving_the_others(spark):
    rows = spark.createDataFrame([(i if i else None, f"t{i}") for i in range(3000)], "doc_id long, text string").withColumn("place", F.lit("x"))
    members = spark.createDataFrame([(i, -i) for i in range(0, 6000, 7)], "doc_id long, n long")
    wanted = {i for i in range(7, 3000, 7)}
    assert {r["doc_id"]: r["n"] for r in rows_of(rows, members, "doc_id").collect()} == {i: -i for i in wanted}
    rest = rows_without(rows, members, "doc_id")
    assert rest.columns == rows.columns and {r["doc_id"] for r in rest.collect()} == {None, *range(1, 3000)} - wanted
    assert rows_without(rows, members.limit(0), "doc_id").count() == 3000


def test_pipeline_stages_leave_clean_documents_alone(spark, scratch):
    spark.createDataFrame([(1, "Paris"), (2, " ".join(f"question{i}" for i in range(20)))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    draw = random.Random(9)
    passage = sentences(draw, 60)
    texts = ["Paris is nice", "x " + " ".join(f"question{i}" for i in range(20)), f"first {passage}", f"\ufffd other {passage} end é", None, ""]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4, 5]
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()}
    assert cut[2] == texts[2] and cut[3].startswith("\ufffd other") and len(cut[3]) < 30 and cut[0] == texts[0]
    one = corpus_pipeline.keep_one_of_similar(spark, docs.unionAll(docs.where("doc_id = 2").withColumn("doc_id", F.lit(9).cast("long"))), scratch)
    assert sorted(r["doc_id"] for r in one.collect()) == [0, 1, 2, 4]
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs.limit(0), scratch).count() == 0


def test_shingles_of_few_documents_are_held_at_once():
    docs = pd.DataFrame({"component": 1, "doc": range(1200), "copies": 1, "blocks": 2, "text": "a b c d e f"})
    parts = list(_block_rows(iter([docs])))
    assert sum(map(len, parts)) == 2400
    assert max(map(len, parts)) <= 1000


def test_overlapping_repeats_become_one_range():
    rng = np.random.default_rng(5)
    whole = rng.integers(98, 123, 84, dtype="uint8")
    quotes = np.stack([whole] * 12)
    for row in range(2, 12):  # ever shorter beginnings of the same text, then other bytes
        quotes[row, 84 - 3 * row :] = rng.integers(66, 91, 3 * row, dtype="uint8")
    doc, start = np.arange(12), np.full(12, 100, dtype="int32")
    packed = zlib.compress(pickle.dumps((doc, start, start + 84 - SHORTEST, quotes)))
    found = _compare(1)(pd.DataFrame({"kind": [1], "at": [0], "data": [packed]}))
    ranges = sorted(zip(*(a.tolist() for a in _unpacked(found["data"]))))
    assert ranges == [(1, 100, 184)] + [(row, 100, 184 - 3 * row) for row in range(2, 12)]


def test_few_texts_are_held_at_once(monkeypatch):
    monkeypatch.setattr(repeats, "_TEXT_CHUNK", 4)
    batch = pa.record_batch({"doc_id": [3, 1, 2, 5], "text": ["abc", "é", "", "xyz"]})
    parts = list(repeats._in_parts(iter([batch, batch.slice(0, 0), batch.slice(3)])))
    assert parts == [([3, 1], [b"abc", "é".encode()]), ([2, 5, 5], [b"", b"xyz", b"xyz"])]
