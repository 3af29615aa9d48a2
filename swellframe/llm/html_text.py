"""Extract a web page's main text using its line-block distribution.

Stripping the markup leaves one line per text block, with blank lines in place of layout elements
and boilerplate (menus, adverts, forms, comments). Line lengths are summed over a sliding window.
Each contiguous run of non-zero sums is a segment, and segments whose peak reaches a threshold
(``surge``) are kept as main text.
"""

import re
from collections import Counter
from collections.abc import Collection
from functools import partial
from html.parser import HTMLParser
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from swellframe.llm.batches import sanitize_text, with_computed_columns

# HTML elements grouped by their role in a page.
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_TEXT_BLOCK_TAGS = {
    *"address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr".split(),
    *"li ol p pre summary table td th tr ul".split(),
}
_ARTICLE_TAGS = {"article", "main"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_PERIPHERAL_TAGS = _BOILERPLATE_TAGS - {"form", "header"}
_LAYOUT_TAGS = {
    "body",
    "center",
    "details",
    "div",
    "section",
    *_ARTICLE_TAGS,
    *_BOILERPLATE_TAGS,
}
_HIDDEN_TAGS = {
    *"audio button canvas iframe noscript object script select style svg".split(),
    *"template textarea title video".split(),
}

# Keywords in a class, id or role that mark boilerplate, and prefixes that only describe a wrapper.
_BOILERPLATE_KEYWORDS = {
    *"ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments".split(),
    *"complementary consent contentinfo cookie cookies footer masthead menu modal nav".split(),
    *"navbar navigation newsletter notice pagination popup promo related share sidebar".split(),
    *"social sponsor sponsored subscribe".split(),
}
_WRAPPER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

# A camelCase word boundary, as in commentList. The minimum lengths exclude generated names.
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{3})(?=[A-Z][a-z]{3})")

# Eight digits already exceed every code point, and int() rejects strings with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Length multiplier for text outside <article> or <main>, on pages with text inside them.
_WEIGHT_OUTSIDE_ARTICLE = 0.1

# The line and column of a start tag, which identify an element across both parsing passes.
_SourcePosition = tuple[int, int]
_Attributes = list[tuple[str, str | None]]


class _Line(NamedTuple):
    text: str = ""
    length: int = 0
    in_article: bool = False


class _Context(NamedTuple):
    tag: str = ""
    place: _SourcePosition = (0, 0)
    unseen: bool = False
    skipped: bool = False
    in_article: bool = False
    in_link: bool = False


def extract_main_text(
    pages: DataFrame, html_col: str = "html", window: int = 3, surge: int = 80
) -> DataFrame:
    """Add a ``text`` column with each full page's main text (see ``main_text``), without a shuffle.

    Null HTML is treated as empty, and a page without main text yields an empty string. Malformed or
    truncated markup is parsed on a best-effort basis. All rows are kept, including duplicates, and
    an existing ``text`` column is replaced.
    """
    extract = partial(_extract_batch, window, surge)
    return with_computed_columns(
        pages, sanitize_text(pages[html_col]), extract, {"text": "string"}
    )


def main_text(html: str, window: int = 3, surge: int = 80) -> str:
    """Return the main text blocks in order, one per line, unescaped and with whitespace collapsed.

    Args:
        window: The number of lines in the sliding window.
        surge: The minimum window sum for main text, capped at half the page's peak so that very
            short articles are also found. All segments that reach it are kept, but if the
            highest-weighted segment is in an article element, only article text is kept.
    """
    lines = _parse_lines(html, window)
    outside_weight = (
        _WEIGHT_OUTSIDE_ARTICLE if any(line.in_article for line in lines) else 1
    )
    weights = [
        line.length * (1 if line.in_article else outside_weight) for line in lines
    ]
    prefix_sums = [0, *accumulate(weights + [0] * window)]
    window_sums = [
        prefix_sums[start + window] - prefix_sums[start] for start in range(len(lines))
    ]
    threshold = min(surge, max(window_sums, default=0) / 2)

    runs = (
        list(run) for _, run in groupby(range(len(lines)), lambda i: window_sums[i] > 0)
    )
    segments = [
        [i for i in run if lines[i].text]
        for run in runs
        if any(0 < window_sums[i] >= threshold for i in run)
    ]
    best_segment = max(
        segments, key=lambda segment: sum(weights[i] for i in segment), default=[]
    )
    only_articles = any(lines[i].in_article for i in best_segment)
    selected_lines = (lines[i] for segment in segments for i in segment)
    return "\n".join(
        line.text for line in selected_lines if line.in_article or not only_articles
    )


def _extract_batch(window: int, surge: int, pages: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [main_text(html, window, surge) for html in pages.to_pylist()], pa.string()
        )
    ]


def _parse_lines(html: str, window: int) -> list[_Line]:
    """Parse a page into lines, reparsing if most text is in wrappers that look like boilerplate."""
    extractor = _LineExtractor(window)
    lines = extractor.strip(html)
    if not extractor.wrappers or any(line.in_article for line in lines):
        return lines
    reparsed = _LineExtractor(window, spared=extractor.wrappers).strip(html)
    original_len, reparsed_len = (
        sum(line.length for line in result) for result in (lines, reparsed)
    )
    return reparsed if reparsed_len > 2 * original_len else lines


class _LineExtractor(HTMLParser):
    """Parses one page into lines. Line lengths exclude link text.

    Elements in ``spared`` are exempt from boilerplate detection. Candidates for this exemption are
    collected in ``wrappers``.
    """

    def __init__(self, window: int, spared: Collection[_SourcePosition] = ()) -> None:
        super().__init__()
        self.wrappers: set[_SourcePosition] = set()
        self._window = window
        self._spared = spared
        self._form: _SourcePosition = (0, 0)
        self._found_headline = False
        self._lines: list[_Line] = []
        self._pieces: list[str] = []
        self._linked = 0
        self._in_article = False
        self._stack = [_Context()]
        self._open: Counter[str] = Counter()

    def strip(self, html: str) -> list[_Line]:
        html = _LONG_CHARREF_PATTERN.sub(r"&#\1", html)
        # Drop a truncated tag at the end of the page so it is not treated as text.
        truncated_tag = re.compile(r"<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
        self.feed(html[: truncated_tag.start() if truncated_tag else None] + "<br>")
        self._end_line()
        return self._lines

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment regardless of what follows, as browsers do."""
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attrs: _Attributes) -> None:
        is_block = tag in _LAYOUT_TAGS or tag in _TEXT_BLOCK_TAGS
        if is_block and tag != "br":
            self.handle_endtag("p")
        if tag == self._stack[-1].tag and tag in (
            "a",
            "dd",
            "dt",
            "li",
            "td",
            "th",
            "tr",
        ):
            self.handle_endtag(tag)
        parent, position = self._stack[-1], self.getpos()
        is_hidden = parent.unseen or _is_hidden(tag, attrs)
        is_exempt = tag == "main" or position in self._spared
        element = _Context(
            tag,
            position,
            is_hidden,
            is_hidden
            or (
                not is_exempt
                and (parent.skipped or _is_boilerplate(tag, attrs, parent))
            ),
            parent.in_article or tag in _ARTICLE_TAGS,
            parent.in_link or tag == "a",
        )
        self._separate(element, parent)
        if not is_hidden:
            self._note_wrappers(element)
        if tag not in _VOID_TAGS:
            self._stack.append(element)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            element = self._stack.pop()
            self._open[element.tag] -= 1
            self._separate(element, self._stack[-1])

    def handle_data(self, data: str) -> None:
        context = self._stack[-1]
        if not context.skipped:
            self._pieces.append(data)
            self._linked += len(data.strip()) if context.in_link else 0
            self._in_article = context.in_article

    def _note_wrappers(self, element: _Context) -> None:
        """Record candidate wrappers: forms around an article or nav, and the headline's ancestors."""
        if element.tag == "form":
            self._form = element.place
        if element.tag not in ("article", "nav", "h1") or any(
            self._open[tag] for tag in _PERIPHERAL_TAGS
        ):
            return
        if element.tag != "h1" and self._open["form"]:
            self.wrappers.add(self._form)
        elif element.tag == "h1" and not self._found_headline:
            # An <h1> in a masthead or banner is the site name, not the headline.
            in_page_form = self._open["form"] > 0 and self._form in self.wrappers
            self._found_headline = (
                element.in_article or in_page_form or not element.skipped
            )
            if element.in_article and element.skipped:
                self.wrappers.update(ancestor.place for ancestor in self._stack)

    def _separate(self, element: _Context, parent: _Context) -> None:
        """Break lines at blocks. Outside articles, add one blank per layout tag, ``window`` per article tag."""
        if element.tag in _LAYOUT_TAGS or element.tag in _TEXT_BLOCK_TAGS:
            self._end_line()
        if element.tag in _LAYOUT_TAGS and not parent.in_article and not parent.skipped:
            self._lines += [_Line()] * (self._window if element.in_article else 1)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._lines.append(
                _Line(text, max(len(text) - self._linked, 1), self._in_article)
            )
        self._pieces, self._linked = [], 0


def _is_hidden(tag: str, attrs: _Attributes) -> bool:
    # Treat a hidden <html> or <body> as visible, since scripts reveal it once the page loads.
    hidden = tag not in ("html", "body") and any(
        name == "hidden"
        or (
            name == "style" and "display:none" in (value or "").lower().replace(" ", "")
        )
        for name, value in attrs
    )
    return hidden or tag in _HIDDEN_TAGS


def _is_boilerplate(tag: str, attrs: _Attributes, parent: _Context) -> bool:
    if tag in ("html", "body"):
        return False
    words = set()
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            tokens = _CAMEL_CASE_BOUNDARY.sub("-", value).lower().split()
            relevant_tokens = (
                token for token in tokens if not token.startswith(_WRAPPER_PREFIXES)
            )
            words.update(re.findall("[a-z]+", " ".join(relevant_tokens)))
    if not words.isdisjoint(_BOILERPLATE_KEYWORDS):
        return True
    # Keep a header inside an article, since it contains the headline.
    return (
        not parent.in_article if "header" in (tag, *words) else tag in _BOILERPLATE_TAGS
    )
