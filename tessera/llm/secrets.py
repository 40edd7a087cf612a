"""Finding credentials in texts with one automaton for all rules.

The rules are regular expressions over bytes. Their positions are combined into one
deterministic automaton (subset construction, then minimised), which reads texts backwards:
its state after a byte tells which rules have a match that starts there. So one pass over the
bytes finds every start, and only there is a rule's own expression asked where its match ends.

Some bytes, such as line breaks, lead every state back to the first one. Texts are cut at them,
and the pieces are read side by side with NumPy.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``shortest`` bytes.

    Patterns are made of single characters, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{n,}``.
    """

    kind: str
    pattern: bytes
    shortest: int = 1
    group: int = 0
    either_case: bool = False

    def compiled(self) -> re.Pattern[bytes]:
        return re.compile(self.pattern, re.IGNORECASE if self.either_case else 0)


RULES = (
    Rule(
        "assign",
        rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=6,
        group=2,
        either_case=True,
    ),
    Rule("access", rb"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", rb"[0-9a-f]{24,}"),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", rb"gh[pousr]_[A-Za-z0-9]+", shortest=40),
    Rule("chat", rb"xox[abprs]-[A-Za-z0-9-]+", shortest=15),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

_TOKENS = re.compile(rb"(?P<mark>[()|?*+]|\{(?P<least>\d+),\})|\[(?:\\.|[^\]\\])+\]|\\x[0-9a-fA-F]{2}|\\.|[^\\\[]", re.DOTALL)
_PIECE, _CHUNK = 2048, 4 << 20
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class _Positions:
    """The places of a pattern that take a byte, and which can come before which.

    A part of a pattern is described by whether it can be empty, and by the places that can
    take its first and its last byte.
    """

    def __init__(self):
        self.takes: list[np.ndarray] = []
        self.before: list[set[int]] = []

    def add(self, rule: Rule) -> tuple[bool, set[int], set[int]]:
        self.flags = re.IGNORECASE if rule.either_case else 0
        self.tokens, self.at = list(_TOKENS.finditer(rule.pattern)), 0
        return self._choice()

    def _next_is(self, *marks: bytes) -> bool:
        return self.at < len(self.tokens) and self.tokens[self.at][0] in marks

    def _choice(self):
        empty, first, last = self._sequence()
        while self._next_is(b"|"):
            self.at += 1
            other = self._sequence()
            empty, first, last = empty or other[0], first | other[1], last | other[2]
        return empty, first, last

    def _sequence(self):
        whole = (True, set(), set())
        while self.at < len(self.tokens) and not self._next_is(b"|", b")"):
            whole = self._joined(whole, self._repeated())
        return whole

    def _joined(self, a, b):
        for place in b[1]:
            self.before[place] |= a[2]
        return a[0] and b[0], a[1] | b[1] if a[0] else a[1], a[2] | b[2] if b[0] else b[2]

    def _repeated(self):
        begin, part = self.at, self._single()
        if self._next_is(b"?"):
            self.at += 1
            return True, *part[1:]
        least = self.tokens[self.at]["least"] if self.at < len(self.tokens) else None
        if not least and not self._next_is(b"*", b"+"):
            return part
        end, whole = self.at, part
        for _ in range(int(least or 1) - 1):
            self.at = begin
            part = self._single()
            whole = self._joined(whole, part)
        self._joined(part, part)
        self.at = end + 1
        return whole[0] or self.tokens[end][0] == b"*", *whole[1:]

    def _single(self):
        token = self.tokens[self.at]
        self.at += 1
        if token[0] == b"(":
            part = self._choice()
            self.at += 1
            return part
        one = re.compile(token[0], self.flags | re.DOTALL)
        self.takes.append(np.array([one.fullmatch(bytes([b])) is not None for b in range(256)]))
        self.before.append(set())
        return False, {len(self.takes) - 1}, {len(self.takes) - 1}


@dataclass(frozen=True)
class Automaton:
    """``symbol`` of each byte, ``step[state, symbol]`` and the rules (as bits) that start in a state.

    The last symbol stands between texts. State 0 is the first one.
    """

    symbol: np.ndarray
    step: np.ndarray
    starts: np.ndarray


@functools.lru_cache(maxsize=4)
def automaton(rules: tuple[Rule, ...]) -> Automaton:
    """The smallest automaton that reads backwards and knows where matches of any rule start."""
    places, ends, begins = _Positions(), set(), []
    for rule in rules:
        empty, first, last = places.add(rule)
        if empty:
            raise ValueError(f"rule {rule.kind} matches the empty text")
        ends |= last
        begins.append(first)
    takes = np.array(places.takes)
    states, step = {frozenset(): 0}, []
    for state in states_in_order(states):
        open_places = np.array(sorted(ends.union(*(places.before[p] for p in state))))
        columns, which = np.unique(takes[open_places], axis=1, return_inverse=True)
        reached = [states.setdefault(frozenset(open_places[column].tolist()), len(states)) for column in columns.T]
        step.append(np.array(reached)[which.ravel()])
    step = np.array(step)
    starts = np.array([sum(1 << r for r, first in enumerate(begins) if first & state) for state in states])
    groups, group = 0, np.unique(starts, return_inverse=True)[1].ravel()
    while group.max() + 1 > groups:  # states stay apart while a byte leads them to different groups
        groups = group.max() + 1
        group = np.unique(np.column_stack([group, group[step]]), axis=0, return_inverse=True)[1].ravel()
    group = (group - group[0]) % groups
    member = np.unique(group, return_index=True)[1]
    step, symbol = np.unique(group[step[member]], axis=1, return_inverse=True)
    step = np.column_stack([step, np.zeros(len(step), dtype=step.dtype)])
    return Automaton(symbol.ravel().astype("uint8"), step.astype("int32"), starts[member])


def states_in_order(states: dict) -> Iterator:
    """Keys of a dictionary that grows while they are read."""
    done = 0
    while done < len(states):
        new = list(states)[done:]
        done += len(new)
        yield from new


def find_starts(texts: list[bytes], machine: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Places in the joined texts (one byte between two) where matches start, and of which rules."""
    raw = np.frombuffer(b"\0".join([b"", *texts, b""]), dtype="uint8")
    symbols = machine.symbol[raw]
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    symbols[bounds] = machine.step.shape[1] - 1
    resets = np.flatnonzero((machine.step == 0).all(axis=0)[symbols])
    cuts = resets[np.unique(np.searchsorted(resets, np.arange(0, len(raw), _PIECE)).clip(max=len(resets) - 1))]
    cuts = np.unique(np.append(cuts, len(raw) - 1))
    order = np.argsort(-np.diff(cuts), kind="stable")
    lengths, at = np.diff(cuts)[order], cuts[1:][order].copy()
    width, step = machine.step.shape[1], machine.step.ravel()
    found, state = np.zeros(len(raw), dtype="int32"), np.zeros(len(lengths), dtype="int32")
    open_pieces = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    for n in open_pieces.tolist():
        here = at[:n]
        state = step[state[:n] * width + symbols[here]]
        found[here] = state
        here -= 1
    rules = machine.starts[found]
    places = np.flatnonzero(rules)
    return places - 1, rules[places]


def _spans(texts: list[bytes], rules: tuple[Rule, ...]) -> list[list[tuple[str, int, int]]]:
    """Secrets of every text by start, then in the order of the rules; places count characters."""
    spans = [[] for _ in texts]
    patterns = [rule.compiled() for rule in rules]
    places, starting = find_starts(texts, automaton(rules))
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(begins, places, side="right") - 1
    last, free = -1, []
    for text, place, bits in zip(owner.tolist(), (places - begins[owner]).tolist(), starting.tolist()):
        if text != last:
            last, free = text, [0] * len(rules)
        for r, rule in enumerate(rules):
            if bits >> r & 1 and place >= free[r]:
                match = patterns[r].match(texts[text], place)
                free[r] = match.end()
                if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
                    start = len(texts[text][:place].decode("utf-8", "replace"))
                    spans[text].append((rule.kind, start, start + len(match[0].decode("utf-8", "replace"))))
    return spans


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start, end in characters) of every whole text.

    Matches of one rule never overlap and the leftmost counts; those of different rules may.
    Too short matches are dropped, but the text they cover stays taken. A NULL or empty text
    has no secrets. Every row gives a row, repeated and NULL ids included.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, chunk, size = [], [], 0
            for text in batch.column(1):
                chunk.append((text.as_py() or "").encode())
                size += len(chunk[-1])
                if size > _CHUNK:
                    spans += _spans(chunk, rules)
                    chunk, size = [], 0
            spans += _spans(chunk, rules)
            found = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans], type=_SPANS)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["doc_id", "secrets"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    )
