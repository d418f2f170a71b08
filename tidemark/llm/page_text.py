"""Main text of web pages by the maximum-scoring run of blocks.

A page is a sequence of text blocks.  Its words score positive and the tags
around them negative, and the main text is the contiguous run of blocks with the
highest sum, which one scan finds.  Tag costs come from labelled pages: pages
that mark their content with an ``article`` or ``main`` element tell how much of
the text under each kind of element belongs to the content.  Classes of elements
that practically never hold content, and a list of usual ones, are left out
unless they enclose the page's content.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that the tag costs are learned from.
SAMPLE = 2_000

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
                  r"""|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S | re.I)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that have no end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not end a block of text.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements, and words of class, id and role, that hold no main text.
_ASIDE = frozenset("head nav footer aside form button select dialog menu svg object".split())
_ASIDE_MARKS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies consent disqus footer
    masthead menu modal nav navbar navigation newsletter notice notices notification popup promo related respond search share sharing sidebar
    skip social sponsor sponsored subscribe toolbar widget""".split())
#: Elements nested deeper have no effect of their own.
_DEEPEST = 256
#: Share of the page's words above which an element is no aside: if only a part of a class or id is a listed word
#: (or it is a form), if a whole class or id is, and for elements such as nav, which never are the content by their length.
_PART, _WHOLE, _NEVER = 0.5, 0.9, 1.0


class Costs(NamedTuple):
    """Cost of each kind of element, and the kinds that hold no content."""

    cost: dict[str, float]
    aside: frozenset[str]


class _Element(NamedTuple):
    """An open element: its name, kind (name and class or id), listed words, and the share of words up to which it is an aside (0 if it is none)."""

    name: str
    kind: str
    words: frozenset[str]
    share: float
    at: int


def _element(name: str, more: str, at: int) -> _Element:
    marks = [(m[2] or m[3] or m[4] or "").lower() for m in _MARKS.finditer(more)] if "=" in more else []
    words = {w for m in marks for w in re.split(r"[^a-z]+", m)}
    listed = words & _ASIDE_MARKS if name not in ("html", "body", "main", "article") else set()
    if name in _ASIDE and name != "form" or name == "header" and "article" not in words:
        share = _NEVER
    elif listed:
        share = _WHOLE if any(w in listed for m in marks for w in m.split()) else _PART
    else:
        share = _PART if name == "form" else 0.0
    return _Element(name, " ".join([name, *sorted(marks)]), frozenset(listed), share, at)


def _walk(page: str) -> Iterator[tuple[str, list[_Element], str]]:
    """The text pieces of a page, each with the open elements around it and the tag that ends it.

    As in browsers, a tag that the page never closes takes the rest of it, and
    elements nested deeper than ``_DEEPEST`` count as parts of the one above; both
    keep the time in proportion to the page.
    """
    at, open_now = 0, []
    for tag in _TAG.finditer(page + ">"):
        name = (tag["name"] or "").lower()
        yield page[at:tag.start()], open_now, name
        at = tag.end()
        if not name or name in _VOID:
            continue
        if not tag["end"]:
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_now and open_now[-1].name == name:
                open_now = open_now[:-1]
            if len(open_now) < _DEEPEST:
                open_now = [*open_now, _element(name, tag["more"] or "", at)]
        else:
            for k in range(len(open_now) - 1, -1, -1):
                if open_now[k].name == name:
                    open_now = open_now[:k]
                    break
    yield page[at:], open_now, ""


def _pieces(page: str, learned: frozenset[str] = frozenset()) -> Iterator[tuple[str, list[_Element], str, bool]]:
    """The pieces of ``_walk``, and whether each lies in an aside.

    Page builders and themes name wrappers of the whole content like asides.  An
    element is none if it encloses the longest article or main element or most of
    the page's words; nor are parts of a class that together hold most of them.
    """
    pieces = list(_walk(page))
    limit = lambda e: e.share or _WHOLE * (e.kind in learned)
    counted = [(len(text.split()), around) for text, around, _ in pieces if text.strip()]
    every = sum(n for n, _ in counted)
    own, marked, above, total = defaultdict(int), defaultdict(int), {}, 0
    for n, around in counted:
        free = all(e.share < _NEVER for e in around)
        total += n * free
        for i, e in enumerate(around):
            if e.name in ("article", "main"):
                marked[e.name, e.at] += n
                above[e.name, e.at] = around[:i]
            elif free and limit(e):
                own[e] += n
    kept = {e.at for e, n in own.items() if n > limit(e) * total}
    for name in ("article", "main"):
        if longest := max((k for k in marked if k[0] == name), key=marked.get, default=None):
            kept |= {e.at for e in above[longest] if e.share < _NEVER or 2 * marked[longest] > every}
    by_word = defaultdict(int)
    for n, around in counted:
        if all(e.share < _NEVER for e in around):
            for word in {w for e in around if e.share == _PART and e.at not in kept for w in e.words}:
                by_word[word] += n
    usual = {w for w, n in by_word.items() if n > _PART * total}
    aside = lambda e: limit(e) and e.at not in kept and not (e.share == _PART and e.words and e.words <= usual)
    for text, around, tag in pieces:
        yield text, around, tag, bool(text.strip()) and any(aside(e) for e in around)


def _shares(batches) -> Iterator[pa.RecordBatch]:
    """Words under each kind of element, inside and outside the marked content; what the usual lists leave out does not count."""
    inside, total = defaultdict(int), defaultdict(int)
    for batch in batches:
        for page in batch["html"].to_pylist():
            for text, around, _, out in _pieces(page or ""):
                n = 0 if out else len(text.split())
                marked = any(e.name in ("article", "main") for e in around)
                for kind in {e.kind for e in around} if n else ():
                    total[kind] += n
                    inside[kind] += n * marked
    kinds = list(total)
    yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array([inside[k] for k in kinds], pa.int64()), pa.array([total[k] for k in kinds], pa.int64())], ["kind", "inside", "total"])


def learn(pages: DataFrame, sample: int = SAMPLE) -> Costs:
    """Costs from at most ``sample`` pages that mark their content.

    An element of a kind not seen there costs one word if it has a class, id or role, else nothing.
    """
    marked = pages.where(F.lower("html").rlike(r"<(article|main)\b")).select("html").limit(sample)
    found = marked.mapInArrow(_shares, "kind string, inside long, total long").groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("total").alias("total")).collect()
    cost = {r.kind: 20.0 * (1 - r.inside / r.total) for r in found}
    return Costs(cost, frozenset(r.kind for r in found if " " in r.kind and r.total >= 20 and r.inside < 0.01 * r.total))


def _cost(around: list[_Element], costs: Costs) -> float:
    """Cost of a block: that of the elements around it, none inside an article or main element."""
    if any(e.name in ("article", "main") for e in around):
        return 0.0
    return sum(costs.cost.get(e.kind, float(" " in e.kind)) for e in around if e.name not in ("html", "body"))


def main_text(page: str | None, costs: Costs) -> str:
    """The blocks of the best run, each with single spaces, joined by line feeds; empty if there is none."""
    blocks: list[tuple[float, str]] = []
    text, around_block = "", []
    for piece, around, tag, out in _pieces(page or "", costs.aside):
        if not out:
            text += piece
            if piece.strip():
                around_block = around
        if tag and tag not in _INLINE:
            own = " ".join(entities.unescape(text).split())
            if own:
                blocks.append((_cost(around_block, costs), own))
            text = ""
        elif tag == "br":
            text += " "
    if own := " ".join(entities.unescape(text).split()):
        blocks.append((0.0, own))
    best, total, start, run = 0.0, 0.0, 0, (0, 0)
    for i, (cost, own) in enumerate(blocks):
        if total <= 0:
            total, start = 0.0, i
        total += own.count(" ") + 1 - cost
        if total > best:
            best, run = total, (start, i + 1)
    return "\n".join(own for _, own in blocks[slice(*run)])


def extract(pages: DataFrame, costs: Costs) -> DataFrame:
    """page_id, url, text and n_chars of every page; ``pages`` needs page_id, url and html, and null html has no text."""
    shared = pages.sparkSession.sparkContext.broadcast(costs)

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, shared.value) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
