"""The main text of web pages: the stretch of a page that scores best.

Every word of a page scores positive and every tag negative, each tag as much as pages with a
marked article teach: what stands between menu entries costs much, what stands between
paragraphs next to nothing. One scan finds the contiguous stretch with the highest sum. Parts
that say themselves what they are, such as navigation, adverts, forms or reader comments, score
nothing and are left out of the result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import map_texts

#: About so many pages teach the weights of tags.
SAMPLE_PAGES = 2000
#: Bounds of a tag's score; a word scores 1.
LEAST, MOST = -2.0, -0.1
#: So many characters count as a word where a script writes no spaces.
WORD_CHARS = 12

# A tag ends at the first ">" outside a quoted value, or with the page.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<values>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_VALUE = re.compile(r"""(?<![\w-])(class|id|role|style|hidden|aria-hidden)(?![\w-])(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
# Scores of tags that no page teaches: least for links, which menus are made of.
USUAL = dict.fromkeys(INLINE | {"p", "h1", "h2", "h3", "h4", "h5", "h6"}, MOST) | {"a": LEAST}
OTHERS = -0.5
# Inline or not, these keep words apart.
SPACING = {"br", "td", "th"}
# Elements that end an open one of the same group.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
# Elements that aren't the article by what they mean.
ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "noscript", "object", "select", "svg", "template", *RAW}
# The same for parts of classes, ids and roles.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "sponsor", "sponsored", "promo", "promotion",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "toolbar", "pagination", "pager", "search",
    "sidebar", "aside", "widget", "related", "recommended", "trending", "complementary",
    "footer", "copyright", "colophon", "contentinfo", "masthead",
    "cookie", "cookies", "consent", "gdpr", "notice", "alert", "banner", "popup", "modal", "dialog", "newsletter", "subscribe", "signup", "login",
    "comment", "comments", "disqus", "replies", "respond", "discussion",
    "share", "sharing", "social",
}
# Names such as "no-sidebar" or "comments-open" describe a state of the page.
_STATE_FIRST, _STATE_LAST = {"has", "have", "is", "no", "with", "without"}, {"open", "closed", "enabled", "disabled", "on", "off"}
_ARTICLE = r"(?i)<(?:article|main)[\s>]"


@dataclass
class Piece:
    """A tag or the text between two tags. ``part`` is the innermost part around it that may be left out."""

    text: str | None
    tag: str
    part: int
    in_article: bool


@dataclass
class Page:
    pieces: list[Piece] = field(default_factory=list)
    #: For each part that may be left out: the one around it, and whether it is left out.
    around: list[int] = field(default_factory=lambda: [-1])
    aside: list[bool | None] = field(default_factory=lambda: [False])


def _names(values: str) -> tuple[set[str], bool]:
    """The words of an element's class, id and role, and whether it is hidden."""
    words, hidden = set(), False
    for name, *value in _VALUE.findall(values):
        name, value = name.lower(), "".join(value)
        if name == "style":
            hidden |= bool(_INVISIBLE.search(value))
        elif name == "hidden" or name == "aria-hidden":
            hidden |= name == "hidden" or value.lower() == "true"
        else:
            for one in value.split():
                parts = [p.lower() for p in _NAME_PARTS.findall(one)]
                if parts and parts[0] not in _STATE_FIRST and parts[-1] not in _STATE_LAST:
                    words.update(parts)
    return words, hidden


def parse(source: str) -> Page:
    """The tags and texts of a page in order. Takes any text; linear in its length."""
    page, at = Page(), 0
    # Open elements: name, part, and whether it is the article. Unmarked inline ones are left out.
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    count = Counter()

    def leave(depth: int) -> None:
        for name, _, _ in stack[depth:]:
            count[name] -= 1
        del stack[depth:]

    while at < len(source):
        found = _MARKUP.search(source, at)
        start = found.start() if found else len(source)
        if start > at:
            page.pieces.append(Piece(source[at:start], "", stack[-1][1], stack[-1][2]))
        if not found:
            break
        at, name = found.end(), (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            depth = len(stack) - 1
            while count[name] and stack[depth][0] != name:
                depth -= 1
            page.pieces.append(Piece(None, name, *stack[depth][1:]))
            if count[name]:
                leave(depth)
            continue

        if name not in INLINE:
            closes = next((s for s in SIBLINGS if name in s), set()) | {"p"}
            depth = len(stack) - 1
            while depth and stack[depth][0] in INLINE:
                depth -= 1
            while depth and stack[depth][0] in closes:
                leave(depth)
                depth -= 1
        _, part, in_article = stack[-1]
        words, hidden = _names(found["values"]) if found["values"].strip(" /") and name not in ("html", "body") else (set(), False)
        named = bool(words & ASIDE_WORDS)
        header = not in_article and (name == "header" or "header" in words)
        if name in ("h1", "main"):
            # What holds the main heading is no menu or form, whatever its name.
            around = part
            while around and page.aside[around] is None:
                page.aside[around] = False
                around = page.around[around]
        if hidden or named or header or name in ASIDE:
            page.around.append(part)
            certain = hidden or header or name in ASIDE and name != "form"
            page.aside.append(True if certain else None)
            part = len(page.around) - 1
        page.pieces.append(Piece(None, name, part, in_article))
        if name in VOID or name in INLINE and part == stack[-1][1]:
            continue
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(source, at)
            at = end.start() if end else len(source)
        stack.append((name, part, in_article or name in ("article", "main")))
        count[name] += 1
    for i, around in enumerate(page.around):
        page.aside[i] = page.aside[i] is not False or around >= 0 and page.aside[around]
    return page


def _size(text: str) -> int:
    return max(len(text.split()), len(text.strip()) // WORD_CHARS)


def _score(piece: Piece, weights: dict[str, float]) -> float:
    if piece.text is not None:
        return _size(piece.text)
    return weights.get(piece.tag, USUAL.get(piece.tag, OTHERS))


def extract(source: str | None, weights: dict[str, float]) -> str:
    """The main text of a page, one line per block; empty if it has none."""
    page = parse(source or "")
    best, total, low, first, span = 0.0, 0.0, 0.0, 0, (0, 0)
    for i, piece in enumerate(page.pieces):
        if not page.aside[piece.part]:
            total += _score(piece, weights)
        if total - low > best:
            best, span = total - low, (first, i + 1)
        if total < low:
            low, first = total, i + 1
    blocks, block = [], []
    for piece in page.pieces[slice(*span)]:
        if piece.text is None:
            if piece.tag in SPACING:
                block.append(" ")
            elif piece.tag not in INLINE:
                blocks.append(block)
                block = []
        elif not page.aside[piece.part]:
            block.append(html.unescape(piece.text))
    lines = (" ".join("".join(b).split()) for b in [*blocks, block])
    return "\n".join(line for line in lines if line)


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words and each tag stand inside and outside of marked articles."""
    inside, outside = Counter(), Counter()
    for batch in batches:
        for text in batch.column("html"):
            page = parse(text.as_py())
            for piece in page.pieces:
                side = inside if piece.in_article and not page.aside[piece.part] else outside
                side[piece.tag] += 1 if piece.text is None else _size(piece.text)
    names = sorted(inside | outside)
    yield pa.RecordBatch.from_pydict({"tag": names, "inside": [inside[n] for n in names], "outside": [outside[n] for n in names]})


def tag_weights(pages: DataFrame, rows: int = SAMPLE_PAGES) -> dict[str, float]:
    """The score of each tag, learned from about ``rows`` pages that mark their article.

    It is the logarithm of how much more often a tag stands inside articles than outside,
    against the same for a word, within :data:`LEAST` and :data:`MOST`. Without such pages no
    weights are learned, and tags have usual ones.
    """
    chosen = F.xxhash64(*(F.col(f"`{c}`") for c in pages.columns if c != "html")) / F.lit(2.0**64) + 0.5 < rows / max(pages.count(), 1)
    sample = pages.where(chosen).where(F.col("html").rlike(_ARTICLE)).select("html")
    counts = map_texts(sample, _count_pieces, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    found = {r["tag"]: (r["inside"], r["outside"]) for r in counts.collect()}
    all_in, all_out = (sum(n[i] for n in found.values()) + 1 for i in (0, 1))

    def odds(tag: str) -> float:
        inside, outside = found[tag]
        return log((inside + 0.5) / all_in) - log((outside + 0.5) / all_out)

    return {tag: min(max(odds(tag), LEAST), MOST) for tag in found if tag}


def main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, from its whole ``html``.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments: one line per block, with character references decoded
    and white space as single spaces. Pages that are null or empty, or have no text, give an
    empty one. Other columns are ignored; repeated rows are kept. ``weights`` are those of
    :func:`tag_weights`, by default learned from ``pages``.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    weights = tag_weights(pages) if weights is None else weights

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(text.as_py(), weights) for text in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kinds = pages.schema
    return map_texts(pages, read, f"page_id {kinds['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"))
