import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import tokens
from tessera.llm.packing import RoomTree, best_fit_decreasing, pack, token_pieces
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.tokens import WordEncoder


def whole(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_ids_of_the_whole_text(tokenizers, name):
    words = WordEncoder(f"{tokenizers}/{name}")
    alphabet = st.sampled_from(list("ab Z9'.,_-²\n\t \xa0\x85\x1c éΣσ́İ你👋<|>")) | st.characters(codec="utf-8")

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet, max_size=40))
    def check(text):
        assert words.encode(text).tolist() == whole(f"{tokenizers}/{name}", [text])[0]

    check()
    text = "don't <|endoftext|> it's  we'll.\n\n!!! (x)...  "
    assert words.encode(text).tolist() == whole(f"{tokenizers}/{name}", [text])[0]


def test_punctuation_joins_the_mark_of_a_decomposed_letter(tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    for text in ["the\u0130>,' the", "\u0130!"]:
        assert WordEncoder(path).encode(text).tolist() == whole(path, [text])[0]


def test_words_in_use_outlive_a_full_cache(tokenizers, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_CHARS", 200)
    words = WordEncoder(f"{tokenizers}/byte_bpe_50k.json")
    for i in range(300):
        words.encode(f"often used words x{i}")
        assert " used" in words.known or " used" in words.older
        assert len(words.known) + len(words.older) < 150


def test_token_files_round_trip(odd_docs, tokenizers, scratch):
    path = f"{tokenizers}/word_bpe_49k.json"
    back = read_token_files(write_token_files(odd_docs, f"file://{scratch}/files", path, end_id=1)).orderBy("doc_id").collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    start = 0
    for row, doc_id in zip(back, sorted(texts), strict=True):
        ids = whole(path, [texts[doc_id]])[0] + [1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert read_token_files(write_token_files(odd_docs.limit(0), f"file://{scratch}/none", path, end_id=1)).count() == 0


def test_tightest_room():
    tree, rooms = RoomTree(100), random.Random(3).sample(range(1, 101), 20)
    for room in rooms:
        tree.mark(room, True)
    for length in range(1, 101):
        assert tree.tightest(length) == min((r for r in rooms if r >= length), default=None)


def test_best_fit_decreasing_equals_placing_one_by_one():
    for seed in range(30):
        draw = random.Random(seed)
        capacity = draw.choice([7, 50, 64])
        lengths = sorted((draw.randint(1, capacity) for _ in range(200)), reverse=True)
        rooms: list[int] = []
        for length in lengths:
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else capacity) - length)
        plan, used = best_fit_decreasing({n: lengths.count(n) for n in set(lengths)}, capacity)
        assert used == len(rooms)
        assert capacity * used - sum(lengths) == sum(rooms)
        assert {p.length for p in plan} == set(lengths)


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    rows = pack(token_pieces(odd_docs, path, end_id=2, capacity=64), capacity=64).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = [i for p in pieces for i in np.frombuffer(p["ids"], "<u4").tolist()]
        assert ids == whole(path, [text])[0] + [2]
        assert all(p["length"] == 64 for p in pieces[1:])
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert pack(token_pieces(odd_docs.limit(0), path, end_id=2, capacity=64), capacity=64).count() == 0
