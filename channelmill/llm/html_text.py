"""Extract the main content of web pages using line-block text density.

Stripping the markup leaves a sequence of mostly blank lines. A sliding-window sum of line lengths rises sharply
where an article starts and drops to zero where it ends. The text between those boundaries is extracted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmill.llm.documents import text_or_empty

# HTML tags by layout role: void elements, line breaks, containers, hidden content and boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LINE_BREAK_TAGS = set(
    "blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre table th tr ul".split()
)
_CONTAINER_TAGS = set(
    "address article aside body center details div figure footer form header main nav section td".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
# Maps an element to the start tags that implicitly close it when its end tag is omitted.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {
    "tr": {"tr"},
    "a": {"a"},
    "p": (_LINE_BREAK_TAGS | _CONTAINER_TAGS) - {"br"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = set("""
    ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sharing sidebar social sponsor sponsored subscribe widget
    """.split())
_NAME_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A line of text and its density weight: the character count, excluding links outside an article."""

    text: str = ""
    weight: int = 0


@dataclass(frozen=True)
class LineBlockConfig:
    """Density thresholds for blocks of `window` consecutive lines.

    A block is dense if its character count reaches both `surge_chars` and `surge_share` times that of the page's
    densest block. The densest block always qualifies, so very short articles are kept.
    """

    window: int = 3
    surge_chars: int = 80
    surge_share: float = 0.25


def extract_main_text(
    html: Column | str, config: LineBlockConfig = LineBlockConfig()
) -> Column:
    """Extract each page's article text, excluding menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace is collapsed, and lines are joined with a single space. Null pages
    and pages without article text return an empty string. Malformed or truncated markup is parsed on a best-effort
    basis. This is a column expression: it needs no shuffle, and identical pages give identical results regardless
    of other columns.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page.as_py(), config) for page in pages], pa.string()
        )

    return F.arrow_udf(extract, "string")(text_or_empty(html))


def extract_article(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract one page's article. If none is found, retry ignoring the class and id of the headline's ancestors."""
    parser = _LineParser(config.window)
    text = _extract_dense_text(parser.strip(html), config)
    if (
        len(text) < config.surge_chars
        and parser.around_headline
        and not parser.has_article()
    ):
        fallback_text = _extract_dense_text(
            _LineParser(config.window, parser.around_headline).strip(html), config
        )
        return fallback_text if len(fallback_text) >= config.surge_chars else text
    return text


def _extract_dense_text(lines: Sequence[Line], config: LineBlockConfig) -> str:
    regions = find_dense_regions([line.weight for line in lines], config)
    return " ".join(
        line.text for region in regions for line in lines[region] if line.weight
    )


def find_dense_regions(weights: Sequence[int], config: LineBlockConfig) -> list[slice]:
    """Return a line slice for each run of non-empty blocks whose peak reaches the density threshold."""
    densities = [
        sum(weights[start : start + config.window]) for start in range(len(weights))
    ]
    max_density = max(densities, default=0)
    threshold = max(
        min(max_density, max(config.surge_chars, config.surge_share * max_density)), 1
    )
    runs = (
        list(run)
        for _, run in groupby(range(len(densities)), key=lambda i: densities[i] > 0)
    )
    return [
        slice(run[0], run[-1] + 1)
        for run in runs
        if max(densities[i] for i in run) >= threshold
    ]


class _Element(NamedTuple):
    """An open HTML element and the context that applies to its text."""

    tag: str = ""
    hidden: bool = False
    furniture: bool = False
    form: bool = False
    link: bool = False
    headline: bool = False
    depth: int = 0  # 1 inside the main content, 2 inside an article
    boxes: tuple[int, ...] = (
        0,
    )  # ids of the nearest enclosing containers, innermost first
    is_bare: bool = (
        False  # directly inside a div without attributes, which is treated as a paragraph
    )
    number: int = 0  # ordinal of the start tag within the page


class _LineParser(HTMLParser):
    """Parses HTML into lines of text, dropping boilerplate and inserting blank lines between containers.

    The class and id attributes are ignored for elements whose start tag ordinal is in `wrappers`.
    """

    def __init__(self, window: int, wrappers: Collection[int] = ()):
        super().__init__()
        self.around_headline: set[int] = set()
        self._wrappers, self._start_tags = wrappers, 0
        self._window = window
        self._open = [_Element()]
        self._open_tags = Counter()
        self._boxes: dict[object, int] = {}
        self._lines: list[tuple[Line, _Element]] = []
        self._pieces: list[str] = []
        self._weight = 0

    def strip(self, html: str) -> list[Line]:
        # Browsers treat marked sections like <![if IE]> as comments, and Python rejects huge numeric references.
        self.feed(
            re.sub(
                r"&#0*+[0-9]{8,};?|(&#)0+(?=[0-9])",
                lambda m: m[1] or "\ufffd",
                html.replace("<![", "<! ["),
            )
        )
        # Flush any trailing text. Calling close() would also emit a truncated tag as text.
        self.feed("\n")
        self._end_line()
        lines, prev_containers, min_depth = [], (), self._marked_depth()
        for line, element in self._lines:
            containers = element.boxes[element.is_bare :][:2]
            if prev_containers[:1] != containers[:1]:
                is_nested = any(
                    inner[1:] == outer[:1] != (0,)
                    for inner, outer in (
                        (prev_containers, containers),
                        (containers, prev_containers),
                    )
                )
                lines += [Line()] * (1 if is_nested else self._window)
            lines.append(line if element.depth >= min_depth else Line())
            prev_containers = containers
        return lines

    def has_article(self) -> bool:
        """Return whether any text was found inside an element marked as an article."""
        return any(element.depth == 2 for _, element in self._lines)

    def _marked_depth(self) -> int:
        """Return the minimum depth to keep, trusting article or main markup that has the headline or half the text."""
        total_weight = sum(line.weight for line, _ in self._lines)
        for depth in (2, 1):
            marked_lines = [
                (line.weight, element.headline)
                for line, element in self._lines
                if element.depth >= depth
            ]
            if 2 * sum(weight for weight, _ in marked_lines) >= total_weight or any(
                is_headline for _, is_headline in marked_lines
            ):
                return depth
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self.handle_endtag(self._open[-1].tag)
        attributes = {name: value or "" for name, value in attrs}
        self._start_tags += 1
        if self._start_tags in self._wrappers:
            attributes |= {"class": "", "id": ""}
        element = self._boxed(
            _create_child_element(self._open[-1], tag, attributes, self._start_tags),
            attributes,
        )
        self._edge(element, self._open[-1])
        if tag == "h1" and element.furniture:
            ancestor_ordinals = (ancestor.number for ancestor in reversed(self._open))
            self.around_headline |= set(
                takewhile(
                    lambda ordinal: ordinal not in self.around_headline,
                    ancestor_ordinals,
                )
            )
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._edge(self._open[-1]._replace(tag=tag), self._open[-1])
            return
        while True:
            self._edge(self._open[-1], self._open[-2])
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not (element.hidden or element.furniture or element.form):
            self._pieces.append(data)
            self._weight += (
                0 if element.link and element.depth < 2 else len(" ".join(data.split()))
            )

    def _boxed(self, element: _Element, attributes: dict[str, str]) -> _Element:
        """Assign a container id. Sibling sections share one, as do same-class siblings and an article's contents."""
        parent = self._open[-1]
        if (
            parent.depth == 2
            or element.tag == "body"
            or (element.tag not in _CONTAINER_TAGS and element.depth == parent.depth)
        ):
            return element._replace(
                boxes=parent.boxes,
                is_bare=parent.is_bare and element.tag not in _LINE_BREAK_TAGS,
            )
        merge_siblings = "class" in attributes or element.tag == "section"
        container_key = (
            (parent.boxes[0], element.tag, attributes.get("class"))
            if merge_siblings
            else object()
        )
        container_id = self._boxes.setdefault(container_key, len(self._boxes) + 1)
        return element._replace(
            boxes=(container_id, *parent.boxes[:2]),
            is_bare=element.tag == "div" and not attributes,
        )

    def _edge(self, element: _Element, parent: _Element) -> None:
        if (
            element.tag in _LINE_BREAK_TAGS
            or element.tag in _CONTAINER_TAGS
            or element.depth != parent.depth
        ):
            self._end_line()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            # Treat a line with high link density as navigation, regardless of the text between the links.
            self._lines.append(
                (
                    Line(text, self._weight if 4 * self._weight >= len(text) else 0),
                    self._open[-1],
                )
            )
        self._pieces, self._weight = [], 0


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str], ordinal: int
) -> _Element:
    role = attributes.get("role", tag).lower()
    labels = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    boilerplate_names = {
        part.lower()
        for part in _NAME_PART_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", labels))
    } & _BOILERPLATE_NAMES
    if tag in _BOILERPLATE_TAGS:
        boilerplate_names.add(tag)
    if parent.depth == 2:
        boilerplate_names.discard("header")
    depth = (
        2
        if role == "article" or attributes.get("itemprop") == "articleBody"
        else int(role == "main")
    )
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    return _Element(
        tag,
        hidden=parent.hidden or is_hidden,
        # Page-level wrappers are often forms, or are named after boilerplate they contain alongside the content.
        furniture=role not in ("html", "body", "main")
        and (parent.furniture or bool(boilerplate_names)),
        form=not depth and (parent.form or tag == "form"),
        link=parent.link or (tag == "a" and "href" in attributes),
        headline=parent.headline or tag == "h1",
        depth=max(parent.depth, depth),
        number=ordinal,
    )
