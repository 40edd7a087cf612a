"""Main text of web pages, with extraction paths agreed per host.

Pages of one host share a template, so the container that holds the article has the same
path of tags and classes on all of them. Every page scores its containers and votes for the
best one's path; the votes are summed per host in Spark, and each page is then read again by
its host's winning path. A page whose own text misleads (a short article beside a long
notice) is thus read like its neighbours.

Class names such as "sidebar" or "comments" stand on what surrounds an article, but also on
wrappers that hold it. So an element with such a name is left out only where it does not hold
the winning container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import written

# A tag that is never closed ends before the next one, so every character is looked at once or twice.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|(?=<)|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style noscript template textarea title iframe svg math object canvas noframes xmp".split())
_LEFT_OUT = frozenset("nav header footer aside menu button select dialog head".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_CONTAINERS = frozenset("article main section div td body blockquote center".split())
# Words in class names, ids and roles that may mark text around the article.
_AROUND = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices
    pager pagination popup promo promoted promotion related reply replies respond search share sharing sidebar signup skip
    social sponsor sponsored subscribe subscription toolbar widget""".split()
)
# "has-sidebar" and "no-comments" tell of a layout, not of what the element is.
_LAYOUT = frozenset("has no not with without hide hides is".split())
_ARTICLE = frozenset("article content entry main post story".split())
# Ids of these are made from headings and say nothing about their role.
_SLUGGED = _INLINE | frozenset("h1 h2 h3 h4 h5 h6 p section li dt dd".split())
# A container named like surroundings needs this much text to be taken for the article, and
# this many times the text of any other.
_DOUBTED_TEXT, _DOUBTED_TIMES = 500, 40
_CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
# Elements nested deeper than this count as part of the one around them, as in browsers.
_DEEPEST = 512
_DIGITS = re.compile(r"\d+")
_WORDS = re.compile(r"[a-z]+")
_WORD = re.compile(r"\w")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _step(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's step in a generalised path, and whether nothing in it can be the article.

    The step starts with ``!`` if the element is named like surroundings, and with ``?`` if it
    is named like an article as well.
    """
    names: dict[str, str] = {}
    if attributes:
        for m in _ATTRIBUTE.finditer(attributes):
            names.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    out = tag in _LEFT_OUT or "hidden" in names or names.get("aria-hidden") == "true"
    kinds = sorted(_DIGITS.sub("#", names.get("class", "")).replace("/", "|").split())
    mark = "!" if tag == "form" else ""
    if names and tag not in ("html", "body", "article", "main"):
        own_id = "" if tag in _SLUGGED else names.get("id", "")
        marks = f"{names.get('class', '')} {names.get('role', '')} {own_id}".split()
        words = [_WORDS.findall(_CAMEL.sub(" ", m).lower()) for m in marks]
        around = sorted({w for each in words if each and each[0] not in _LAYOUT for w in each if w in _AROUND})
        alike = sorted({m.lower() for m in marks} & _ARTICLE)
        if around:
            mark = "?" if alike else "!"
        kinds += [f"@{w}" for w in (*around, *alike)]
    return mark + ".".join([tag, *kinds]), out


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int, bool]]:
    """The text blocks of a page outside menus, footers and hidden elements, in page order.

    Each is (path, text, characters inside links, whether it is a top heading). The path has
    the enclosing containers and all elements named like surroundings; inline ones only if no
    word of the block is outside them, as a marked link within a sentence is part of it. A
    header inside an article or main element belongs to the text. Character
    references are decoded and white space becomes one space. Unclosed and misnested tags
    are read as browsers do for paragraphs, list items and table cells.
    """
    out: list[tuple[tuple[str, ...], str, int, bool]] = []
    stack: list[tuple[str, str, bool]] = []  # tag, step, around the article
    parts: list[str] = []
    place: tuple[str, ...] | None = None
    linked, around, links, at = 0, 0, 0, 0

    def path() -> tuple[str, ...]:
        return tuple(step for tag, step, _ in stack if tag in _CONTAINERS or step[0] in "!?")

    def end_block() -> None:
        nonlocal linked, place
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((path() if place is None else place, text, linked, bool(stack) and stack[-1][0] == "h1"))
        parts.clear()
        linked, place = 0, None

    def close(down_to: int) -> None:
        nonlocal around, links
        for tag, _, is_around in stack[down_to:]:
            around -= is_around
            links -= tag == "a"
        del stack[down_to:]

    def say(text: str) -> None:
        nonlocal linked, place
        if text and not around:
            parts.append(text)
            if (place is None or place and place[-1][0] in "!?") and _WORD.search(text):
                here = path()
                place = here if place is None or len(here) < len(place) else place
            if links:
                linked += len(text.strip())

    while True:
        m = _TAG.search(page, at)
        if m is None:
            say(page[at:])
            break
        say(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if tag not in _INLINE:
                end_block()
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in _RAW:
            if tag not in _INLINE and tag != "svg":
                end_block()
            if not m[3].rstrip().endswith("/"):
                ended = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = ended.end() if ended else len(page)
            continue
        if tag not in _INLINE:
            end_block()
        if tag in _VOID or len(stack) == _DEEPEST:
            continue
        ends = _CLOSED_BY.get(tag) or ({"p"} if tag in _ENDS_PARAGRAPH else set())
        if ends:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    close(i)
                    break
                if stack[i][0] in _CONTAINERS or stack[i][0] in ("ul", "ol", "dl", "table"):
                    break
        step, is_around = _step(tag, m[3])
        if tag == "header" and any(t in ("article", "main") for t, _, _ in stack):
            is_around = False
        stack.append((tag, step, is_around))
        around += is_around
        links += tag == "a"
    end_block()
    return out


def _shared(a: tuple[str, ...], b: tuple[str, ...]) -> int:
    """Number of first steps that two paths have in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _headline(found: list[tuple[tuple[str, ...], str, int, bool]]) -> tuple[str, ...]:
    """Path of the first top heading. Whatever holds it does not surround the article."""
    return next((path for path, _, _, top in found if top), ())


def container_scores(page: str) -> dict[str, float]:
    """Score of every container by its path: text outside links, three quarters of it per level up.

    Text in an element named like surroundings counts for that element and what is in it only.
    """
    found = blocks(page)
    headline = _headline(found)
    worth: dict[tuple[str, ...], int] = {}
    for path, text, linked, _ in found:
        worth[path] = worth.get(path, 0) + max(0, len(text) - 2 * linked)
    scores: dict[tuple[str, ...], float] = {}
    doubted = set()
    for path, own in worth.items():
        sure = _shared(path, headline)
        marks = [i for i in range(sure, len(path)) if path[i][0] in "!?"]
        doubt = next((i for i in marks if path[i][0] == "!"), len(path))
        for up, depth in enumerate(range(len(path), marks[-1] if marks else 0, -1)):
            scores[path[:depth]] = scores.get(path[:depth], 0.0) + own * 0.75**up
            if depth > doubt:
                doubted.add(path[:depth])
    return {
        "/".join(path): score / _DOUBTED_TIMES if path in doubted else score
        for path, score in scores.items()
        if path not in doubted or score >= _DOUBTED_TEXT
    }


def best_container(scores: dict[str, float]) -> str | None:
    """The path with the highest score, the first by name of equal ones."""
    return max(sorted(scores), key=scores.__getitem__) if scores else None


def text_under(page: str, path: str | None) -> str:
    """Text of the article around containers with this path; of the whole page if none has it.

    The innermost container often lacks the headline, the lead or a short section. So the text
    is that of the enclosing article, main or content container, as long as what each adds is
    not mostly links. Elements named like surroundings are left out unless they hold the
    container or the page's headline.
    """
    found = blocks(page)
    steps = tuple(path.split("/")) if path else ()
    within = len(steps)
    if not any(own[:within] == steps for own, *_ in found):
        steps, within = tuple((best_container(container_scores(page)) or "").split("/")), 0
    headline = _headline(found)

    def belongs(own: tuple[str, ...], depth: int) -> bool:
        sure = max(_shared(own, steps), _shared(own, headline))
        return own[:depth] == steps[:depth] and not any(step[0] in "!?" for step in own[sure:])

    for depth in range(within, 0, -1):
        tag = steps[depth - 1].lstrip("!?").split(".")[0]
        if depth < within and tag not in ("html", "body") and _ARTICLE.intersection(_WORDS.findall(steps[depth - 1].lower())):
            added = [(len(text), linked) for own, text, linked, _ in found if belongs(own, depth) and own[:within] != steps[:within]]
            if 2 * sum(linked for _, linked in added) > sum(size for size, _ in added):
                break
            within = depth
        if tag == "main" or tag == "article" and headline[:depth] == steps[:depth]:
            break
    return " ".join(text for own, text, *_ in found if belongs(own, within))


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, empty for NULL or a text without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The container path that most pages of each host vote for (``host``, ``path``).

    Ties go to the higher total score, then to the first path by name. Pages without text
    do not vote.
    """

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                scores = container_scores(page)
                if best := best_container(scores):
                    rows.append((host, best, scores[best]))
            yield pd.DataFrame(rows, columns=["host", "path", "score"])

    read = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).where("html is not null")
    votes = read.mapInPandas(vote, "host string, path string, score double").groupBy("host", "path").agg(
        F.count("*").alias("votes"), F.sum(F.round("score")).alias("score")
    )
    best = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), F.desc("score"), "path"))
    return votes.withColumn("place", best).where("place = 1").select("host", "path")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text`` instead of the html column.

    NULL or empty html gives an empty text. Pages without a host form a group of their own.
    """
    winners = written(host_paths(pages, url_col, html_col), "host-paths")
    kept = [c for c in pages.columns if c not in (html_col, "main_text")]
    keyed = pages.withColumn("_host", host_of(F.col(url_col)))
    joined = keyed.join(winners.select(F.col("host").alias("_host"), F.col("path").alias("_path")), "_host", "left")
    schema = pages.select(kept).schema.add("main_text", "string")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text_under(page or "", path) for page, path in zip(batch[html_col], batch["_path"])]
            yield batch[kept].assign(main_text=texts)

    return joined.select(*kept, html_col, "_path").mapInPandas(read, schema)
