"""Main content extraction from web pages, based on line-block text density.

Stripping the markup leaves one line per text block, and blank lines in place of menus, adverts and
region boundaries. Text density is the sum of text lengths over a sliding window of lines. The main
content starts where the density rises sharply and ends where it drops to zero. The method is from
Chen, "General Web Page Content Extraction Based on the Line-Block Distribution" (2010).
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.corpus import read_corpus

WINDOW_LINES = 3

# A window is a density peak if it has at least this fraction of the densest window's text.
DENSITY_PEAK_RATIO = 0.4

_LINK_DENSITY_THRESHOLD = 0.7

# A region with a title counts as the main content, rather than just its introduction, if it has at
# least two lines of this length and this fraction of the largest region's text.
_PARAGRAPH_CHARS = 80
_MAIN_CONTENT_RATIO = 0.2

# HTML tags, grouped by their effect on the surrounding and enclosed text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr"
    " li ol p pre summary table tbody td tfoot th thead tr ul".split()
)
_REGION_TAGS = set("article body center div header main section".split())
_INVISIBLE_TAGS = set(
    "canvas iframe noscript object script style svg template title".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog fieldset footer form menu nav select textarea".split()
)

# ARIA roles and class or ID keywords that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies search share sidebar"
    " social sponsor sponsored subscribe".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")


@dataclass(eq=False)
class _Region:
    """A page region spanning the element indices ``first`` to ``last``.

    Regions share a ``kind`` if their tags and classes match all the way up to the document root.
    This is a weak signal unless they are ``named``, meaning they have a class or are a section.
    """

    kind: int = 0
    named: bool = False
    first: int = 0
    last: float = math.inf

    def part(self, tag: str, classes: str | None, first: int) -> "_Region":
        return _Region(
            hash((self.kind, tag, classes)), bool(classes) or tag == "section", first
        )

    def holds(self, other: "_Region") -> bool:
        return self.first <= other.first <= self.last


class _Context(NamedTuple):
    """Parser state for the text inside an open element. Article IDs start at 1."""

    tag: str = ""
    dropped_by: str = ""
    region: _Region | None = None
    article: int = 0
    in_main: bool = False
    in_link: bool = False
    in_title: bool = False


class _Line(NamedTuple):
    text: str = ""
    weight: int = 0
    context: _Context = _Context()


def main_text(html: Column | str) -> Column:
    """Extract the main text of each full page, with blocks in order and whitespace collapsed.

    Character references are decoded. Null pages and pages with only links and boilerplate yield an
    empty string. Malformed HTML is parsed on a best-effort basis. Rows are processed independently,
    so there is no shuffle, and duplicate rows and other columns do not affect the result.
    """

    @F.arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        sources = (page.as_py() or b"" for page in pages.cast(pa.large_binary()))
        texts = [
            extract_main_text(source.decode(errors="replace")) for source in sources
        ]
        return pa.array(texts, pa.string())

    return extract_text_udf(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: str) -> str:
    """Segment one page by text density and join the segments that belong to the main content.

    The title and text directly in the content region are kept regardless of length, since an image
    or link list may separate them from the rest. Other dense segments are kept if they are inside
    that region, in a region of the same kind, or between it and the title. The rest are treated as
    comments or sidebars and dropped.
    """
    lines = _select_semantic_content(_LineParser().lines_of(html))
    if not any(line.weight for line in lines):
        return ""
    content = _find_content_region(lines)
    content_indices = [
        i for i, line in enumerate(lines) if line.context.region is content
    ]
    has_title = any(lines[i].context.in_title for i in content_indices)
    start = (
        content_indices[0] if has_title else _title_before(lines, content_indices[0])
    )

    def is_continuation(region: _Region) -> bool:
        return content.holds(region) or (
            region.kind == content.kind and (content.named or not has_title)
        )

    texts = []
    for segment, has_peak in _segment_by_density([line.weight for line in lines]):
        regions = {lines[i].context.region for i in segment if lines[i].text}
        is_content = start < segment.start < content_indices[0] or any(
            map(is_continuation, regions)
        )
        if content in regions or start in segment or (has_peak and is_content):
            texts += [lines[i].text for i in segment]
    return " ".join(filter(None, texts))


def _segment_by_density(weights: list[int]) -> Iterator[tuple[range, bool]]:
    """Yield each line range between zero-density windows, and whether it has a density peak."""
    padding = WINDOW_LINES - 1
    padded = [0] * padding + weights
    densities = [sum(padded[i : i + WINDOW_LINES]) for i in range(len(padded))]
    min_peak = DENSITY_PEAK_RATIO * max(densities)
    for has_text, group in groupby(range(len(densities)), lambda i: densities[i] > 0):
        if has_text:
            ends = list(group)
            yield range(ends[0], ends[-1] - padding + 1), max(
                densities[i] for i in ends
            ) >= min_peak


def _find_content_region(lines: list[_Line]) -> _Region:
    """Return the region with the most text, preferring ones with their own title and paragraphs."""
    weights = Counter()
    paragraph_counts = Counter()
    titled = set()
    for line in lines:
        region = line.context.region
        weights[region] += line.weight
        if line.context.in_title:
            titled.add(region)
        elif line.weight >= _PARAGRAPH_CHARS:
            paragraph_counts[region] += 1
    min_weight = _MAIN_CONTENT_RATIO * max(weights.values())
    candidates = {
        r for r in titled if paragraph_counts[r] > 1 and weights[r] >= min_weight
    }
    return max(weights, key=lambda region: (region in candidates, weights[region]))


def _title_before(lines: list[_Line], start: int) -> int:
    """Return the index of the last title before ``start``, falling back to ``start``.

    A title above a menu is assumed to be the site name and is ignored.
    """
    num_link_lines = 0
    for i in range(start - 1, -1, -1):
        if lines[i].context.in_title:
            return i if num_link_lines < WINDOW_LINES else start
        num_link_lines += bool(lines[i].text and not lines[i].weight)
    return start


def _select_semantic_content(lines: list[_Line]) -> list[_Line]:
    """Select the lines in ``<article>``, falling back to ``<main>`` and then to all lines.

    If there are several articles, prefer one with a title, then the longest.
    """
    lengths, titled = Counter(), set()
    for line in lines:
        if line.context.article and line.weight:
            lengths[line.context.article] += line.weight
            titled |= {line.context.article} if line.context.in_title else set()
    if lengths:
        best_article = max(
            lengths, key=lambda article: (article in titled, lengths[article])
        )
        return [line for line in lines if line.context.article == best_article]
    if any(line.context.in_main and line.weight for line in lines):
        return [line if line.context.in_main else _Line() for line in lines]
    return lines


class _LineParser(HTMLParser):
    """Parses HTML into lines weighted by length. Lines with high link density get zero weight."""

    def __init__(self) -> None:
        super().__init__()
        self._lines: list[_Line] = []
        self._parts: list[str] = []
        self._linked = 0
        self._elements = 0
        self._gap: list[bool] = []
        self._stack = [_Context(region=_Region())]
        self._open: Counter[str] = Counter()

    def lines_of(self, html: str) -> list[_Line]:
        # Work around HTMLParser failing on unknown marked sections and rescanning the rest of the
        # page for every unterminated tag or comment.
        head, separator, tail = html.replace("<![", "<!-[").rpartition(">")
        self.feed(f"{head}{separator}{tail.replace('<', '&lt;')}<!---->")
        self.close()
        self._end_line()
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent, attributes = self._stack[-1], dict(attrs)
        is_block = tag != "br" and (tag in _PARAGRAPH_TAGS or tag in _REGION_TAGS)
        if (is_block and parent.tag == "p") or (
            tag == parent.tag and tag in ("a", "li", "td")
        ):
            self.handle_endtag(parent.tag)
            parent = self._stack[-1]
        self._border(tag)
        if tag in _VOID_TAGS:
            return
        self._elements += 1
        self._open[tag] += 1
        tag_and_role = tag, attributes.get("role")
        is_article = "article" in tag_and_role
        is_main = "main" in tag_and_role
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        is_wrapped = is_main or (is_article and parent.dropped_by == "form")
        dropped_by = (
            ""
            if is_wrapped and parent.dropped_by not in _INVISIBLE_TAGS
            else parent.dropped_by
        )
        region = parent.region
        if not parent.article and (is_article or tag in _REGION_TAGS or tag == "td"):
            region = region.part(tag, attributes.get("class"), self._elements)
        self._stack.append(
            _Context(
                tag,
                dropped_by
                or (
                    tag if _is_boilerplate(tag, attributes, parent.article > 0) else ""
                ),
                region,
                article=parent.article or (self._elements if is_article else 0),
                in_main=parent.in_main or is_main,
                in_link=parent.in_link or (tag == "a" and "href" in attributes),
                in_title=parent.in_title or tag == "h1",
            )
        )

    def handle_endtag(self, tag: str) -> None:
        self._border(tag)
        target_depth = max(self._open[tag] - 1, 0)
        while self._open[tag] > target_depth:
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            if closed.region is not self._stack[-1].region:
                closed.region.last = self._elements

    def handle_data(self, data: str) -> None:
        context = self._stack[-1]
        if not context.dropped_by:
            self._parts.append(data)
            self._linked += len(" ".join(data.split())) if context.in_link else 0

    def _border(self, tag: str) -> None:
        """Flush the line at a block boundary and record whether it is also a region boundary."""
        context = self._stack[-1]
        is_region = tag in _REGION_TAGS or tag in _BOILERPLATE_TAGS
        if not context.dropped_by and (is_region or tag in _PARAGRAPH_TAGS):
            self._end_line()
            self._gap.append(is_region and not context.article)

    def _end_line(self) -> None:
        """Flush the buffered text as a line.

        Paragraphs follow each other directly. Between regions, each boundary adds a blank line.
        """
        context = self._stack[-1]
        if text := " ".join("".join(self._parts).split()):
            is_link_dense = (
                self._linked >= _LINK_DENSITY_THRESHOLD * len(text)
                and not context.in_title
            )
            weight = 0 if is_link_dense else len(text)
            self._lines += [_Line()] * (len(self._gap) if any(self._gap) else 0)
            self._lines.append(_Line(text, weight, context))
            self._gap = []
        self._parts, self._linked = [], 0


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    """Return whether an element is boilerplate or hidden.

    A header inside an article counts as content, but a nested article is treated as a comment.
    """
    if (
        tag in _INVISIBLE_TAGS
        or tag in _BOILERPLATE_TAGS
        or tag == ("article" if in_article else "header")
    ):
        return True
    if not attributes or tag in ("html", "body", "main", "h1", "h2", "h3"):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        return True
    attr_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).lower()
    tokens = set(re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", attr_text)))
    return bool(tokens & _BOILERPLATE_KEYWORDS) or (
        "header" in tokens and not in_article
    )
