"""Fast encoding of many texts with a tokenizer file.

Tokenizers that split at white space and punctuation encode a text word by word, so each
distinct word (with the white space before it) is encoded once per process and looked up
afterwards. Natural text repeats most of its words, which makes this several times faster
than encoding every text afresh, with the same ids.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

# Unicode white space, as the split patterns of tokenizers understand \s.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters that a normalizer may turn into a letter and a combining mark, which joins the punctuation after it.
_MARKED = r"\u0130\u0958-\u0b5d\u0f43-\u0fb9\ufb1d-\ufb4e"
_MARKS = r"!-/:-@\[-`{-~"
# A single line break and closing punctuation are words of their own: they are always split from letters and digits.
_WORDS = re.compile(
    f"\n(?![{_SPACE}])|[{_SPACE}]*+[^\\W_{_MARKED}]++(?=[{_MARKS}]*+(?![^{_SPACE}]))|[{_MARKS}]++(?![^{_SPACE}])|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++"
)
_CACHED_CHARS = 3_000_000
# Words of these letters, with a space before them or not, are never split further.
_LETTERS = "".join(c for c in map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]) if c not in "×÷")
_PLAIN = re.compile(f" ?[{_LETTERS}]+")


class WordEncoder:
    """Encodes texts to token ids word by word with a bounded cache.

    Strings of special tokens inside a text are ordinary text, and no special tokens are
    added. The first text is also encoded whole: a tokenizer that does not split like this
    would give other ids and is refused.
    """

    def __init__(self, path: str):
        # Spark runs a task per core; threads for a few short words would only cost time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.chars = 0
        self.tested = False
        self.spelling = self._spelling()

    def _spelling(self) -> dict[int, str] | None:
        """How the tokenizer's model sees a space and each plain letter.

        The model alone is much faster on a word than the whole tokenizer. None if it gives other ids.
        """
        tokenizer = self.tokenizer

        def seen(text: str) -> str:
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))

        if not tokenizer.pre_tokenizer or not all(t.special for t in tokenizer.get_added_tokens_decoder().values()):
            return None
        spelling = {ord(c): seen(c) for c in _LETTERS} | {ord(" "): seen(" a").removesuffix(seen("a"))}
        for word in (_LETTERS, f" {_LETTERS}"):
            ids = [t.id for t in tokenizer.model.tokenize(word.translate(spelling))]
            if ids != tokenizer.encode(word, add_special_tokens=False).ids:
                return None
        return spelling

    def _learn(self, words: set[str]) -> None:
        """Look words up among the older ones, and encode those that are new.

        A full cache becomes the older one, so that words in use outlive those seen once.
        """
        if self.chars > _CACHED_CHARS:
            self.known, self.older, self.chars = {}, self.known, 0
        known, older = self.known, self.older
        known.update((w, older[w]) for w in words if w in older)
        new = [w for w in words if w not in known]
        if self.spelling:
            model, plain = self.tokenizer.model, _PLAIN.fullmatch
            for word in filter(plain, new):
                known[word] = array("I", [t.id for t in model.tokenize(word.translate(self.spelling))]).tobytes()
            new = [w for w in new if w not in known]
        for word, ids in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[word] = array("I", ids.ids).tobytes()
        self.chars += sum(map(len, words))

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text as unsigned 32-bit integers."""
        words = _WORDS.findall(text)
        ids = list(map(self.known.get, words))
        if None in ids:
            unknown = [i for i, found in enumerate(ids) if found is None]
            self._learn({words[i] for i in unknown})
            for i in unknown:
                ids[i] = self.known[words[i]]
        out = np.frombuffer(b"".join(ids), dtype="<u4")
        if words and not self.tested:
            if out.tolist() != self.tokenizer.encode(text, add_special_tokens=False).ids:
                raise ValueError("this tokenizer does not split texts into words")
            self.tested = True
        return out


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file."""
    return WordEncoder(path)
