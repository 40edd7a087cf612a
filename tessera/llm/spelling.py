"""Grouping the spelling variants of words: rare words one letter away from far commoner ones.

Words are counted over the whole corpus. Two words one edit apart share all letters before the
edit and all after it, so they agree in two of three parts of the shorter one. Words that agree
in two parts meet in one sorted list, which is scanned with an edit matrix: a word keeps the
matrix rows of the letters that it shares with the word before it, and where no way through the
matrix is left below two edits, all words that begin alike are skipped.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written

FEWEST_LETTERS, FEWEST_USES, COMMONER = 7, 2, 10
# Words counted in a task before their counts are passed on.
_COUNTED = 300_000
# Longest list that one task scans; longer ones are scanned in pairs of parts.
LIST_PART = 20_000
_LIST = ("list", "part", "size", "first", "second")
# Latin-1 text: A to Z in lower case, letters from À to ÿ as they are, all else a space.
_LETTERS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c >= 0xC0 else 32 for c in range(256))


def latin_words(text: str | None) -> list[bytes]:
    """Runs of Latin letters (A to Z in lower case), encoded as Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def _count_words(shortest: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counts() -> pd.DataFrame:
            kept = [(word.decode("latin-1"), n) for word, n in seen.items() if len(word) >= shortest]
            seen.clear()
            return pd.DataFrame(kept, columns=["word", "n"])

        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(latin_words(text))
                if len(seen) > _COUNTED:
                    yield counts()
        yield counts()

    return run


def vocabulary(docs: DataFrame, text_col: str = "text", shortest: int = FEWEST_LETTERS, fewest: int = FEWEST_USES) -> DataFrame:
    """``word`` and ``n`` for words of at least ``shortest`` letters used at least ``fewest`` times."""
    partial = docs.select(F.col(text_col).alias("text")).mapInPandas(_count_words(shortest), "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def one_edit_apart(words: list[str], shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """Places (i, j), i < j, of words exactly one edit apart, and the length of their common prefix.

    ``words`` is sorted and free of repeats; ``shared[j]`` is the length of the prefix that word
    ``j`` shares with the one before it.
    """
    end = len(words)
    shared = [*shared, -1]
    after = [end] * end  # the next word that shares less with the one before it
    for j in range(end - 1, -1, -1):
        k = j + 1
        while shared[k] >= shared[j]:
            k = after[k]
        after[j] = k
    for i, word in enumerate(words):
        size, letters = len(word), f"\0{word}\0\0"
        # A row holds the edits between the letters read and as many letters of the word, one
        # fewer and one more. Along the word itself there are none.
        rows = [(1, 0, 1)] * (size + 1)
        j, common = i + 1, size
        while j < end:
            depth = shared[j]
            common = min(common, depth)
            other = words[j]
            del rows[depth + 1 :]
            fewer, equal, more = rows[depth]
            alive = True
            while depth < len(other):
                letter = other[depth]
                if depth > size:
                    alive = False
                else:
                    fewer = min(equal + 1, fewer + (letter != letters[depth]))
                    equal = min(more + 1, fewer + 1, equal + (letter != letters[depth + 1]))
                    more = min(equal + 1, more + (letter != letters[depth + 2]))
                    alive = fewer < 2 or equal < 2 or more < 2
                depth += 1
                if not alive:
                    break
                rows.append((fewer, equal, more))
            if alive:
                if abs(size - depth) < 2 and (fewer, equal, more)[size - depth + 1] == 1:
                    yield i, j, common
                j += 1
            else:
                j += 1
                while shared[j] >= depth:
                    j = after[j]


def _common_prefix(a: str, b: str) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def _scan_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of near words and the commonest of them, for every word of every sorted list.

    Two words may meet in up to three lists; they count in the one that stands for the part in
    which they first differ.
    """
    rows = (row for batch in batches for row in batch[[*_LIST, "word", "n", "side"]].itertuples(index=False, name=None))
    out = []
    for (_, part, size, first, second), members in itertools.groupby(rows, key=lambda row: row[:5]):
        words, counts, sides = zip(*(row[5:] for row in members))
        shared = [0, *map(_common_prefix, words, words[1:])]
        limits = (0, size // 3, 2 * size // 3, size + 1)
        found: dict[int, list] = {}
        for i, j, common in one_edit_apart(words, shared):
            if not limits[part] <= common < limits[part + 1] or min(len(words[i]), len(words[j])) != size:
                continue
            if first != second and sides[i] == sides[j]:
                continue
            for one, other in ((i, j), (j, i)):
                near = found.setdefault(one, [0, (0, "")])
                near[0] += 1
                near[1] = min(near[1], (-counts[other], words[other]))
        out += [(words[i], n, best) for i, (n, best) in found.items()]
        if len(out) > 20_000:
            yield pd.DataFrame(out, columns=["word", "n_near", "best"])
            out = []
    yield pd.DataFrame(out, columns=["word", "n_near", "best"])


def _lists(word: Column) -> Column:
    """The lists that a word stands in, as the shorter of a pair and as the longer one."""
    length, found = F.length(word), []
    for size in (length, length - 1):
        a, b = F.floor(size / 3).cast("int"), F.floor(size * 2 / 3).cast("int")
        after_first, after_second = F.substring(word, length - size + a + 1, length), F.substring(word, length - size + b + 1, length)
        agreed = [after_first, F.concat_ws(" ", F.substring(word, F.lit(1), a), after_second), F.substring(word, F.lit(1), b)]
        found += [
            F.struct(F.xxhash64(F.lit(part), size, letters).alias("list"), F.lit(part).alias("part"), size.alias("size"))
            for part, letters in enumerate(agreed)
        ]
    return F.array(*found)


def near_words(words: DataFrame, list_part: int = LIST_PART) -> DataFrame:
    """``word``, its number of near words (``n_near``) and the commonest (``form``, ``form_n``).

    ``words`` has distinct words and their counts ``n``; words without near ones are left out.
    Of equally common near words the first in code-point order is taken.
    """
    listed = words.select("word", "n", F.inline(_lists(F.col("word")))).where("size > 0")
    sizes = listed.groupBy("list").count().where(F.col("count") > list_part)
    long_lists = written(sizes.select("list", F.ceil(F.col("count") / list_part).cast("int").alias("parts")), "long-word-lists")
    parts = F.coalesce("parts", F.lit(1))
    dealt = listed.join(long_lists, "list", "left").withColumn("side", F.pmod(F.xxhash64("word"), parts).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.withColumns({"first": F.least("side", "other"), "second": F.greatest("side", "other")})
    found = (
        dealt.select(*_LIST, "word", "n", "side")
        .repartition("list", "first", "second")
        .sortWithinPartitions(*_LIST, "word")
        .mapInPandas(_scan_lists, "word string, n_near long, best struct<minus_n: long, form: string>")
    )
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to from ``form`` to form.

    Counts rise at every step, so there are no circles; every pass doubles the steps taken.
    """
    up = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = up.select(F.col("word").alias("root"), F.col("root").alias("next"))
        up = written(
            up.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")),
            "word-roots",
        )
        if up.where("moved").isEmpty():
            return up.drop("moved")
        up = up.drop("moved")


def group_variants(words: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """Every word of a vocabulary (``word``, ``n``) with the form it is a variant of.

    ``n_near`` counts the words exactly one inserted, deleted or replaced letter away. The
    commonest of them is the word's ``form`` if it is at least ``commoner`` times as common,
    with its count ``form_n``; both are NULL otherwise. ``root`` follows the forms to the last
    and is the word itself where there is none.
    """
    words = written(words.select("word", "n"), "vocabulary")
    is_form = F.col("form_n") >= F.col("n") * commoner
    table = written(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, F.col("form")).alias("form"),
            F.when(is_form, F.col("form_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(table.where("form is not null"))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = FEWEST_LETTERS, fewest: int = FEWEST_USES) -> DataFrame:
    """Spelling variants among the words of whole texts; columns as in :func:`group_variants`.

    Words are runs of Latin letters, with A to Z in lower case; those of fewer than ``shortest``
    letters or ``fewest`` uses in all texts are left out. Repeated texts count each time, NULL
    and empty ones hold no words, and a table without words gives an empty result.
    """
    return group_variants(vocabulary(docs, text_col, shortest, fewest))
