"""The main text of web pages by maximum-scoring subsequence.

A page is read as a row of words and tags.  Words score by the kind of element
they stand in, tags cost something, and one linear scan finds the contiguous stretch
with the highest total: the article.  What scores negative inside it (an advert
or a comment box between paragraphs) is left out.  Within an ``article`` or
``main`` element such boxes and tags cost nothing, however many there are, so
they never cut off the paragraphs before or after them.

The weights are learned from pages that label their own main text with an
``article`` or ``main`` element: an element kind scores the log-odds that its
words are main text.  Kinds never seen there score by their name: positive
unless it says menu, advert, comment or the like.  All text of a labelled main
text counts as positive, apart from such boxes.

Markup is read as browsers read it, in time that grows with the page's length
also where tags are left open or closed twice.

Null or empty pages, and pages without main text, give an empty text.  Repeated
rows each give a row.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.sampling import bounded_sample
from playlens.sources.tables import read_table

#: Labelled pages the weights are learned from.
SAMPLE_PAGES = 2000

#: Elements whose content is never shown as text.
_HIDDEN = "script|style|title|noscript|template|textarea|select|svg|iframe|object"
#: The rest of a tag.  As in browsers a quote opens a value only right after an
#: equals sign, and a tag that never ends takes up the rest of the page.
_ATTRIBUTES = r"((?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?!svg\b[^>]*/>)({_HIDDEN})(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+){_ATTRIBUTES}"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.I)
#: Tags that do not end a word or a block.
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that make up a page's layout; others belong to the one around them.
_LAYOUT = frozenset(
    "article aside body button dialog div fieldset figure footer form header main menu nav section table ul ol a".split()
)
_MAIN = frozenset(("article", "main"))
_BOXES = frozenset("nav aside footer form menu button dialog fieldset header".split())
#: Elements that may go around a whole page, its article included.
_WRAPPERS = frozenset(("body", "div", "form"))
#: Names of boxes that are not part of an article, and words that say nothing against it beside them.
_BOX_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav\w*|newsletter|notice|popup|promo\w*"
    r"|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget"
)
_NEUTRAL = re.compile(
    r"\d*|area|article|bar|block|blog|body|bottom|box|buttons?|card|column|container|content|entry|form|group|header|heading"
    r"|icons?|inline|inner|items?|left|links?|list|main|mobile|module|page|panel|posts?|right|row|section|side|signup|site"
    r"|slot|sticky|story|text|thread|title|top|unit|wrap|wrapper"
)


class Place(NamedTuple):
    """Where a text stands: the element that decides, whether in the labelled main text, whether in a box."""

    kind: str = ""
    inside: bool = False
    boxed: bool = False


def names_a_box(name: str) -> bool:
    """Whether a class or id such as ``ad-slot`` names a box; ``share-price`` has a word of its own."""
    parts = re.split(r"[\W_]+", name)
    return any(map(_BOX_WORD.fullmatch, parts)) and all(_BOX_WORD.fullmatch(p) or _NEUTRAL.fullmatch(p) for p in parts)


def _enter(outer: Place, name: str, names: str) -> Place:
    """The place within an element.  A box decides for all that it holds."""
    kind = f"{name} {names}".strip()
    boxed = name in _BOXES or (name != "body" and any(map(names_a_box, names.split())))
    if name in _MAIN and not boxed and not outer.boxed:
        return Place(kind, True, False)
    if outer.boxed or (name == "a" and not boxed):
        return outer
    return Place(kind, outer.inside, boxed)


def tokens(page: str) -> Iterator[tuple[str, str, Place]]:
    """``(text, tag, place)``: a text or the name of a tag, and where it stands."""
    path: list[tuple[str, Place]] = []
    depth: Counter = Counter()
    place = Place()
    at = 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            yield page[at : match.start()], "", place
        at = match.end()
        name = (match[4] or "").lower()
        if name in _LAYOUT:
            if match[3]:
                while depth[name]:
                    closed, _ = path.pop()
                    depth[closed] -= 1
                    if closed == name:
                        break
            elif not match[5].endswith("/") or name not in ("a", "div"):
                names = " ".join(next(filter(None, m), "") for m in _NAMED.findall(match[5]))
                names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
                outer = place
                if name in _MAIN and place.boxed and not place.inside and place.kind.split(" ")[0] in _WRAPPERS:
                    outer = Place()
                path.append((name, _enter(outer, name, names)))
                depth[name] += 1
            place = path[-1][1] if path else Place()
        yield "", name or "!", place
    if at < len(page):
        yield page[at:], "", place


def count_labelled(page: str) -> Counter:
    """Words and tags inside and outside the labelled main text, by kind."""
    seen: Counter = Counter()
    for text, tag, place in tokens(page):
        inside = place.inside and not place.boxed
        if tag:
            seen["<" + tag, inside] += 1
        elif words := len(text.split()):
            seen[place.kind, inside] += words
    return seen


def learn_weights(pages: DataFrame, html_column: str = "html", key: str = "page_id", rows: int = SAMPLE_PAGES) -> dict:
    """The score of a word by the kind of element around it, and of tags by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for page in batch.column(0).to_pylist():
                seen.update(count_labelled(page))
            yield pa.RecordBatch.from_pylist(
                [{"kind": k, "inside": i, "n": n} for (k, i), n in seen.items()],
                pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]),
            )

    labelled = bounded_sample(pages, key, rows).where(F.col(html_column).rlike(r"(?i)<(article|main)\b"))
    counts = labelled.select(html_column).mapInArrow(run, "kind string, inside boolean, n long").groupBy("kind").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")
    )
    return {
        r.kind: math.log((r.inside + 0.5) / (r.n - r.inside + 0.5))
        for r in counts.collect()
    }


def _word_score(place: Place, weights: dict) -> float:
    """What a word counts for.  In a labelled main text only boxes are left out, at no cost."""
    if place.boxed and place.inside:
        return 0.0
    score = max(-5.0, min(5.0, weights.get(place.kind, -2.0 if place.boxed else 1.0)))
    return max(score, 1.0) if place.inside else score


def main_text(page: str, weights: dict) -> str:
    """The text of the highest-scoring stretch of a page, in one line."""
    row, scores = [], {}
    best, best_from, best_to, total, start = 0.0, 0, 0, 0.0, 0
    for text, tag, place in tokens(page):
        if place not in scores:
            scores[place] = _word_score(place, weights)
        if tag:
            score = 0.0 if place.inside else max(-1.0, min(-0.05, weights.get("<" + tag, -0.2)))
            row.append("" if tag in _INLINE else " ")
        else:
            score = scores[place] * len(text.split())
            row.append(html.unescape(text) if scores[place] > 0 else " ")
        if total <= 0:
            total, start = 0.0, len(row) - 1
        total += score
        if total > best:
            best, best_from, best_to = total, start, len(row)
    return " ".join("".join(row[best_from:best_to]).split())


def extract(pages: DataFrame, weights: dict, html_column: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html_column)
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with weights learned from the table's labelled pages."""
    pages = read_table(spark, tables_dir, "pages")
    return extract(pages, learn_weights(pages))
