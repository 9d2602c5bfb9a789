"""Find the article in a web page and return its text.

A page is read as a run of words and tags.  Words score positive and tags
negative, with weights learned from pages that mark their article up, and a
linear scan finds the contiguous region with the highest total.  Elements that
never hold article text (menus, adverts, forms, scripts, comments ...) count as
one costly tag each, and their text is left out.  Where only an id or a part of a
name hints at that, the words score less but stay in the running.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_FIT_PAGES = 4000
#: Share of its score that a word keeps by how doubtful its element is.
KEPT = (1.0, 0.0, 0.1)
#: The article has at least this share of a page's words outside boilerplate.
LEAST_SHARE = 0.1

#: Elements whose text is never part of an article.
SKIPPED = set(
    "head title script style noscript template iframe object svg canvas nav footer aside form button select "
    "option textarea input dialog menu audio video".split()
)
#: Their content is raw text up to the closing tag, whatever it looks like.
RAW = re.compile(r"</(script|style|textarea|title|noscript|template|iframe)\s*>", re.IGNORECASE)
#: Words in a class, id or role that mark boilerplate.
BOILERPLATE = set(
    "ad ads advert adverts advertisement advertising adsense banner promo promotion sponsor sponsored cookie cookies "
    "consent gdpr notice notices alert popup modal overlay newsletter subscribe signup sidebar widget widgets related "
    "recommended share sharing social comment comments commentlist disqus reply replies respond nav navbar navigation "
    "menu breadcrumb breadcrumbs pagination pager footer login search toolbar complementary contentinfo".split()
)
#: These mark boilerplate only outside the article; inside, they hold its title.
OUTER = {"header", "masthead", "topbar", "site-header"}
ARTICLE = {"article", "main"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup td th time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Tags that get a weight of their own, which bounds what the fit gathers.
KNOWN = INLINE | VOID | SKIPPED | ARTICLE | set(
    "word linked skip html body header section div p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table thead tbody tfoot "
    "tr caption figure figcaption blockquote pre address details summary center".split()
)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/<>]*)([^<>]*)>|<[!?][^<>]*>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'<>/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")


@dataclass
class Weights:
    """Scores of a word, of a word inside a link, and of each tag by name; other tags score ``tag``."""

    word: float = 1.0
    linked: float = 0.3
    tag: float = -0.5
    tags: dict[str, float] = field(default_factory=dict)


@dataclass
class Token:
    """A tag (name set) or the text up to the next tag."""

    name: str = ""
    closing: bool = False
    text: str = ""
    attributes: str = ""
    match: int = -1  # the closing tag's index, for an opening tag


def tokens(page: str) -> list[Token]:
    """Split a page into tags and texts, and pair each opening tag with its closing one."""
    out: list[Token] = []
    at, open_tags = 0, {}
    while m := _TAG.search(page, at):
        if m.start() > at:
            out.append(Token(text=page[at : m.start()]))
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        token = Token(name, bool(m[1] or m[4]), attributes=m[3] or m[6] or "")
        if token.closing:
            if stack := open_tags.get(name):
                out[stack.pop()].match = len(out)
        elif name not in VOID and not token.attributes.endswith("/"):
            open_tags.setdefault(name, []).append(len(out))
        out.append(token)
        if not token.closing and name in ("script", "style", "textarea", "title", "noscript", "template", "iframe"):
            end = next((e for e in RAW.finditer(page, at) if e[1].lower() == name), None)
            at = end.start() if end else len(page)
    if at < len(page):
        out.append(Token(text=page[at:]))
    return out


def _attributes(token: Token) -> dict[str, str]:
    """A tag's attributes by name; the first of equal names counts."""
    out: dict[str, str] = {}
    for name, a, b, c in _ATTRIBUTE.findall(token.attributes):
        out.setdefault(name.lower(), (a or b or c).lower())
    return out


def _hidden(attributes: dict[str, str]) -> bool:
    style = re.sub(r"\s", "", attributes.get("style", ""))
    return "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in style


def _names(token: Token, attributes: dict[str, str]) -> tuple[set[str], set[str]]:
    """An element's classes and roles, and all that can be read from its names: ids and hyphenated parts too."""
    whole, every = set(), set()
    for attribute in ("class", "id", "role"):
        names = attributes.get(attribute, "")
        # A heading's id repeats its text, to link to it.
        if attribute == "id" and re.fullmatch("h[1-6]", token.name):
            continue
        every.update(names.split(), re.split(r"[\s_-]+", names))
        if attribute != "id":
            whole.update(names.split())
    return whole, every


def _totals(page: list[Token]) -> tuple[list[int], list[int]]:
    """Before each token and at the end: the words so far outside skipped elements, and the article elements opened."""
    words, articles, skipped = [0], [0], -1
    for i, token in enumerate(page):
        if token.name in SKIPPED:
            skipped = max(skipped, token.match)
        words.append(words[-1] + (0 if token.name or i < skipped else len(token.text.split())))
        articles.append(articles[-1] + (token.name in ARTICLE and not token.closing))
    return words, articles


def _boilerplate(token: Token, at: int, inside: bool, totals: tuple[list[int], list[int]]) -> tuple[bool, int]:
    """Whether an element is boilerplate, and else how doubtful: 1 if it holds most of the page's words, 2 if not."""
    if token.name in SKIPPED:
        return True, 0
    if token.name == "header":
        return not inside, 0
    if not token.attributes or token.name in ("html", "body", "main"):
        return False, 0
    attributes = _attributes(token)
    if _hidden(attributes):
        return True, 0
    # Names of inline elements describe words, such as the comments in a code listing.
    if token.name in INLINE:
        return False, 0
    words, articles = totals
    end = max(token.match, at + 1)
    # A wrapper named after something that it also holds is no boilerplate itself.
    wrapper = token.name not in ARTICLE and articles[end] > articles[at + 1]
    marks = BOILERPLATE if inside else BOILERPLATE | OUTER
    whole, every = _names(token, attributes)
    if wrapper or not every & marks:
        return False, 0
    bulk = 2 * (words[end] - words[at]) > words[-1]
    if whole & marks:
        return not bulk, 1
    return False, 0 if bulk or token.name in ARTICLE else 2


@dataclass
class Part:
    """What the scan sees: a text with its words, a tag, or a whole skipped element."""

    kind: str
    words: int = 0
    text: str = ""
    inside: bool = False  # of an article element
    block: int = 0
    doubt: int = 0


def parts(page: str) -> tuple[list[Part], list[tuple[int, int]]]:
    """A page's texts and tags in order, and the ranges of them that article elements span.

    A skipped element appears as one part of kind ``skip``.
    """
    page_tokens = tokens(page)
    out: list[Part] = []
    articles: list[tuple[int, int]] = []
    open_articles: list[tuple[int, int]] = []
    totals = _totals(page_tokens)
    doubtful = [0, 0, 0]  # where the elements of each doubt end
    at = block = links = 0
    while at < len(page_tokens):
        token = page_tokens[at]
        while open_articles and at > open_articles[-1][1]:
            articles.append((open_articles.pop()[0], len(out)))
        inside = bool(open_articles)
        if not token.name:
            text = html.unescape(token.text)
            out.append(Part("linked" if links else "word", len(text.split()), text, inside, block, 2 if at < doubtful[2] else int(at < doubtful[1])))
            at += 1
            continue
        dropped, doubt = (False, 0) if token.closing else _boilerplate(token, at, inside, totals)
        if dropped:
            words = sum(len(t.text.split()) for t in page_tokens[at + 1 : token.match] if not t.name) if token.match > at else 0
            out.append(Part("skip", words, "", inside, block))
            block += token.name not in INLINE
            at = max(at, token.match)
        else:
            if not inside:
                doubtful[doubt] = max(doubtful[doubt], token.match)
            if token.name == "a":
                links = 0 if token.closing else 1
            if token.name not in INLINE:
                block += 1
                links = 0
            if token.name in ARTICLE and token.match > at:
                open_articles.append((len(out), token.match))
            # Words on either side of a line break or a table cell's edge stay apart.
            out.append(Part(token.name, 0, " " if token.name in ("br", "td", "th") else "", inside, block))
        at += 1
    articles += [(start, len(out)) for start, _ in open_articles]
    return out, articles


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; the first of equals, (0, 0) if none is positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def extract(page: str | None, weights: Weights) -> str:
    """The article's text: one line per block, white space inside a block as single spaces."""
    found, articles = parts(page or "")
    scores, n_words = [_score(part, weights) for part in found], sum(part.words for part in found if part.kind != "skip")
    # If next to nothing is free of doubt, the names were misleading and the next doubt counts in full.
    for doubt in range(3):
        start, end = best_region([score * KEPT[part.doubt] if part.words and part.doubt > doubt else score for part, score in zip(found, scores)])
        if sum(p.words for p in found[start:end] if p.kind != "skip" and p.doubt <= doubt) > LEAST_SHARE * n_words:
            break
    before = [0]
    for part in found:
        before.append(before[-1] + (part.words if part.kind != "skip" else 0))
    # The region's edges move to those of an article element that holds most of it: the largest that
    # holds little else, or the smallest.  Without one, they move to those of its blocks.
    region, holders = before[end] - before[start], []
    for a, b in articles:
        common = before[max(min(b, end), max(a, start))] - before[max(a, start)]
        if 2 * common > region:
            little_else = 2 * common > before[b] - before[a]
            holders.append((not little_else, a - b if little_else else b - a, a, b))
    if holders:
        _, _, start, end = min(holders)
        kept = found[start:end]
    else:
        blocks = {p.block for p in found[start:end] if p.words and p.kind != "skip"}
        kept = [p for p in found if p.block in blocks]
    lines: dict[int, list[str]] = {}
    for part in kept:
        lines.setdefault(part.block, []).append(part.text)
    return "\n".join(line for texts in lines.values() if (line := " ".join("".join(texts).split())))


def _score(part: Part, weights: Weights) -> float:
    if part.kind in ("word", "linked"):
        return part.words * (weights.word if part.kind == "word" else weights.linked)
    # Inside an article an advert or a form is left out but doesn't cut the article in two.
    return 0.0 if part.kind == "skip" and part.inside else weights.tags.get(part.kind, weights.tag)


def tally(page: str) -> Counter:
    """Counts of (kind, whether inside the article) for a page with exactly one article element, else none."""
    found, articles = parts(page)
    counts: Counter = Counter()
    if len(articles) == 1:
        first, last = articles[0]
        for i, part in enumerate(found):
            kind = "word" if part.kind == "skip" else part.kind
            counts[kind, first <= i < last and part.kind != "skip"] += part.words
            if part.kind not in ("word", "linked"):
                counts[part.kind, first < i < last - 1] += 1
    return counts


def fit(pages: DataFrame, max_pages: int = MAX_FIT_PAGES) -> Weights:
    """Learn the weights from at most ``max_pages`` pages, those with the smallest hashed ids.

    A page with one article element labels itself: what that element holds is
    content, the rest is not.  A weight is the log odds of being content, held
    positive for words and negative for tags, in units of a word's.  Without such
    pages the defaults stay.
    """
    ids = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                total.update(tally(page or ""))
        rows = [(kind, inside, n) for (kind, inside), n in total.items() if kind in KNOWN]
        yield pa.RecordBatch.from_pylist([dict(kind=k, inside=i, n=n) for k, i, n in rows], pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    # At most max_pages ids, so this side can always be broadcast; the counts have one row per known tag.
    counted = pages.select("page_id", "html").join(F.broadcast(ids), "page_id").select("html").mapInArrow(run, "kind string, inside boolean, n long")
    counts = {(r.kind, r.inside): r.n for r in counted.groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()}
    return weigh(counts)


def weigh(counts: dict[tuple[str, bool], int]) -> Weights:
    odds = {kind: float(np.log((counts.get((kind, True), 0) + 1) / (counts.get((kind, False), 0) + 1))) for kind, _ in counts}
    if odds.get("word", 0) <= 0:
        return Weights()
    unit = odds.pop("word")
    linked = min(max(odds.pop("linked", 0) / unit, 0.05), 1.0)
    return Weights(1.0, linked, tags={kind: min(max(v / unit, -10.0), -0.05) for kind, v in odds.items()})


def main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Per page its page_id, url, article text and the text's length in characters.

    A null or empty page, or one without words outside boilerplate, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page, weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"),
                "url": batch.column("url"),
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64()),
            })

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with weights learned from the pages that mark their article."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_text(pages, fit(pages))
