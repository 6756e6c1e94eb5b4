"""Parse an HTML page into text blocks and the scored containers that hold them.

Boilerplate (``is_furniture``) is everything on a page other than its article. This module removes
elements identified as boilerplate by tag, role or name, and lists that are mostly links. Unlabeled
boilerplate is left to host-level voting.
"""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from sheetfeed.llm import markup

# HTML tags, grouped by their role in text layout.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("div dl ol section table td ul".split())
TEXT_TAGS = frozenset(
    "address blockquote caption dd details dt fieldset figcaption figure hgroup legend li p pre "
    "summary tbody tfoot th thead tr".split()
)
BLOCK_TAGS = CONTAINER_TAGS | BOILERPLATE_TAGS | HEADING_TAGS | LIST_TAGS | TEXT_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Keywords matched in tags, roles, classes and ids. Layout words also appear on whole-page wrappers.
LAYOUT_WORDS = frozenset(
    "ad ads aside banner complementary contentinfo foot footer form header masthead menu menubar "
    "nav navbar navigation rail side sidebar toolbar topbar widget widgets".split()
)
BOILERPLATE_WORDS = LAYOUT_WORDS | frozenset(
    "adsbygoogle advert advertisement advertising adverts alert alertdialog breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright dialog disclaimer discussion "
    "disqus gdpr login modal newsletter notice notices pager pagination paywall popup promo "
    "promotion recommended related replies reply respond responses search share sharing signup "
    "skip social sponsor sponsored subscribe tags".split()
)
ARTICLE_WORDS = frozenset("article entry main post story".split())
# CSS classes that describe the page's state or topic rather than the element's role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|is|no|with|without|tag|category|author|lang)[-_]"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Page-specific numbers in names such as post-17 or story20240101.
SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
GRID_CLASS_PATTERN = re.compile(r"(?:col|grid|span)\b")
# Headings that start a boilerplate section.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader )?(?:comments?|responses|replies|kommentare?|commentaires?|comentarios?)"
    r"(?: \(\d+\))?|leave a (?:comment|reply)|related (?:articles|links|posts|stories)"
    r"|advertisement|sponsored",
    re.IGNORECASE,
)

# Link count and link density thresholds for classifying a list as a menu.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.7
# Fraction of a container's score that propagates to its parent container.
CHILD_SCORE_WEIGHT = 0.5
# Per-character score of an <article>, and the score multiplier for text with a headline.
ARTICLE_WEIGHT, HEADLINE_WEIGHT = 1.25, 1.5
# A headline up to this many blocks before a container (e.g. above a byline) is attached to it.
MAX_HEADLINE_DISTANCE = 3
# Minimum prose length for a form to count as a page wrapper based on its text alone.
WRAPPER_PROSE_THRESHOLD = 300
# A path stores the depth and only this many trailing segments, so deep nesting uses linear space.
MAX_PATH_DEPTH = 8

# (path, start block, exclusive end block, score, parent container index)
Container = tuple[str, int, int, float, int]


@dataclass(slots=True)
class _Element:
    """A block-level element. Counts cover only the element until its descendants' are rolled up."""

    tag: str
    parent: "_Element | None"
    words: frozenset[str]
    steps: tuple[str, ...]
    depth: int
    first_block: int
    in_article: bool
    end_block: int = 0
    own_prose: int = 0
    prose: int = 0
    link_text: int = 0
    n_links: int = 0
    has_heading: bool = False
    has_landmark: bool = False
    is_furniture: bool = False
    n_children: int = 0
    kept_prose: int = 0
    direct_prose: int = 0
    score: float = 0.0
    container_no: int = -1


def parse_layout(html: str) -> tuple[list[str], list[Container]]:
    """Return a page's non-boilerplate blocks and its containers. The first container is the whole page."""
    parser = _BlockParser(html)
    _mark_boilerplate(parser.elements)
    content_elements = [
        element for element in parser.elements if not element.is_furniture
    ]
    _score_containers(content_elements)
    content_offsets = [
        0,
        *accumulate(int(not owner.is_furniture) for _, owner in parser.blocks),
    ]
    blocks = [
        (text, owner.tag) for text, owner in parser.blocks if not owner.is_furniture
    ]
    tags = [tag for _, tag in blocks]
    containers: list[Container] = []
    for element in content_elements:
        element.container_no = parent_index = (
            element.parent.container_no if element.parent else -1
        )
        if element.tag in CONTAINER_TAGS or element.parent is None:
            element.container_no = len(containers)
            start = content_offsets[element.first_block]
            end = content_offsets[element.end_block]
            score = element.score
            if (
                element.direct_prose
                and (headline := _find_headline(tags, start)) is not None
            ):
                start = headline
                score = score + (HEADLINE_WEIGHT - 1) * element.direct_prose
            containers.append((_path(element), start, end, score, parent_index))
    return [text for text, _ in blocks], containers


class _BlockParser:
    """Collects text blocks and their elements, closing unclosed elements much as a browser does."""

    def __init__(self, html: str) -> None:
        self._element = _Element("body", None, frozenset(), ("body",), 0, 0, False)
        self.elements = [self._element]
        self.blocks: list[tuple[str, _Element]] = []
        # Stack of open tags: (tag, whether it hides its content, its own or enclosing block element).
        self._open: list[tuple[str, bool, _Element]] = []
        self._positions: dict[str, list[int]] = {}
        self._inside = Counter()
        self._parts: list[str] = []
        self._link_text = 0
        for kind, value, attributes in markup.tokens(html):
            if kind == markup.START:
                self._start_tag(value, attributes)
            elif kind == markup.END:
                self._end_tag(value)
            else:
                self._add_text(value)
        self._close_from(0)
        self._end_block()
        self._element.end_block = len(self.blocks)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._inside["hidden"]:
                self._end_block()
            return
        words, label, is_hidden = (
            _describe_element(tag, attributes)
            if attributes
            else (frozenset(), "", False)
        )
        if tag in BLOCK_TAGS and not self._inside["unread"]:
            while self._element.tag == "p" or self._element.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end_tag(self._element.tag)
            self._start_element(tag, words, label)
        elif not (self._positions.get("pre") or self._positions.get("code")):
            is_hidden |= not words.isdisjoint(BOILERPLATE_WORDS)
        is_hidden |= tag in SKIPPED_TAGS
        self._element.n_links += tag == "a"
        self._inside["hidden"] += is_hidden
        self._inside["unread"] += tag in SKIPPED_TAGS
        self._positions.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, is_hidden, self._element))

    def _end_tag(self, tag: str) -> None:
        if positions := self._positions.get(tag):
            _, is_hidden, element = self._open[positions[-1]]
            # Closing an inline tag such as <b> or <a> does not close the blocks opened inside it.
            if tag in BLOCK_TAGS or is_hidden or element is self._element:
                self._close_from(positions[-1])
            else:
                self._open[positions.pop()] = ("", False, element)
        elif tag == "p":
            self._end_block()

    def _add_text(self, data: str) -> None:
        if not self._inside["hidden"]:
            self._parts.append(data)
            if self._positions.get("a"):
                self._link_text += len(data.strip())

    def _start_element(self, tag: str, words: frozenset[str], label: str) -> None:
        self._end_block()
        parent, words = self._element, words | {tag}
        # An unlabeled element is distinguished from its siblings by position.
        parent.n_children += tag in CONTAINER_TAGS or tag == "tr"
        path_segments = (
            *parent.steps[1 - MAX_PATH_DEPTH :],
            tag + (label or f"[{parent.n_children}]"),
        )
        in_article = parent.in_article or not words.isdisjoint(ARTICLE_WORDS)
        first_block = len(self.blocks)
        self._element = _Element(
            tag, parent, words, path_segments, parent.depth + 1, first_block, in_article
        )
        self.elements.append(self._element)

    def _close_from(self, position: int) -> None:
        while len(self._open) > position:
            tag, is_hidden, element = self._open.pop()
            if tag:
                self._positions[tag].pop()
            if is_hidden:
                self._inside["hidden"] -= 1
                self._inside["unread"] -= tag in SKIPPED_TAGS
            if tag in BLOCK_TAGS and not self._inside["unread"]:
                self._end_block()
                element.end_block = len(self.blocks)
                self._element = element.parent

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            link_length = min(self._link_text, len(text))
            self._element.link_text += link_length
            self._element.own_prose += len(text) - link_length
            if _is_boilerplate_heading(self._element, text):
                self._element.parent.is_furniture = self._element.depth > 1
            self.blocks.append((text, self._element))
        self._parts, self._link_text = [], 0


def _describe_element(
    tag: str, raw_attributes: str
) -> tuple[frozenset[str], str, bool]:
    """Return the words in an element's class, id and role, its path label, and whether it is hidden."""
    attributes = markup.parse_attributes(raw_attributes)
    classes = [
        c
        for c in attributes.get("class", "").split()
        if not MODIFIER_CLASS_PATTERN.match(c)
    ]
    # Ignore heading and anchor ids: they repeat the element's text, e.g. "Comments on cookies".
    element_id = (
        "" if tag in HEADING_TAGS or tag not in BLOCK_TAGS else attributes.get("id", "")
    )
    words = NAME_WORD_PATTERN.findall(
        " ".join([*classes, element_id, attributes.get("role", "")])
    )
    normalized = (
        c if GRID_CLASS_PATTERN.match(c) else SERIAL_NUMBER_PATTERN.sub("*", c)
        for c in sorted(classes)
    )
    id_label = SERIAL_NUMBER_PATTERN.sub("*", element_id and f"#{element_id}")
    label = "".join(f".{name}" for name in normalized) or id_label
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    return frozenset(map(str.lower, words)), label, is_hidden


def _is_boilerplate_heading(element: _Element, text: str) -> bool:
    is_subheading = element.tag in HEADING_TAGS and element.tag != "h1"
    is_leading_subheading = (
        is_subheading and element.first_block == element.parent.first_block
    )
    return is_leading_subheading and bool(BOILERPLATE_HEADING_PATTERN.fullmatch(text))


def _mark_boilerplate(elements: list[_Element]) -> None:
    for element in reversed(elements):
        element.prose += element.own_prose
        element.has_heading |= element.tag in HEADING_TAGS
        element.has_landmark |= element.tag in ("main", "article", "h1")
        if parent := element.parent:
            parent.prose += element.prose
            parent.has_heading |= element.has_heading
            parent.has_landmark |= element.has_landmark
            element.is_furniture |= _is_menu(element)
            # Exclude boilerplate links so a long menu does not get its parent classified as a menu.
            if not element.is_furniture and element.words.isdisjoint(BOILERPLATE_WORDS):
                parent.link_text += element.link_text
                parent.n_links += element.n_links
    for element in elements[1:]:
        is_boilerplate_by_name = _has_boilerplate_name(element, elements[0].prose)
        element.is_furniture |= is_boilerplate_by_name or element.parent.is_furniture


def _is_menu(element: _Element) -> bool:
    if (
        element.tag not in LIST_TAGS
        or element.n_links < MENU_LINKS
        or element.has_landmark
    ):
        return False
    return element.link_text > MENU_LINK_SHARE * (element.link_text + element.prose)


def _has_boilerplate_name(element: _Element, page_prose_length: int) -> bool:
    keywords = element.words & BOILERPLATE_WORDS
    if not keywords or element.tag == "main":
        return False
    is_article_header = (
        keywords == {"header"} and element.parent.in_article and element.has_heading
    )
    has_content = element.has_landmark or (
        keywords == {"form"} and element.prose >= WRAPPER_PROSE_THRESHOLD
    )
    is_page_wrapper = (
        keywords <= LAYOUT_WORDS
        and has_content
        and 2 * element.prose > page_prose_length
    )
    return not (is_article_header or is_page_wrapper)


def _score_containers(elements: list[_Element]) -> None:
    """Score each container by its direct prose length plus a fraction of its child containers' scores."""
    for element in reversed(elements):
        element.score += element.own_prose
        element.kept_prose += element.own_prose
        element.direct_prose += element.own_prose
        if parent := element.parent:
            is_standalone = element.tag in CONTAINER_TAGS and not _is_text_fragment(
                element
            )
            parent.kept_prose += element.kept_prose
            parent.direct_prose += 0 if is_standalone else element.direct_prose
            parent.score += element.score * (CHILD_SCORE_WEIGHT if is_standalone else 1)
        if element.tag == "article":
            element.score = ARTICLE_WEIGHT * element.kept_prose
            element.direct_prose = element.kept_prose


def _is_text_fragment(element: _Element) -> bool:
    """Return whether a container is an unnamed <section>, or an unnamed <div> used as a paragraph."""
    is_paragraph = element.end_block - element.first_block == 1 and element.own_prose
    return element.depth > 1 and (
        element.words == {"section"}
        or (element.words == {"div"} and bool(is_paragraph))
    )


def _find_headline(tags: list[str], start: int) -> int | None:
    """Return the index of the nearest heading at or shortly before ``start`` if it is an <h1>."""
    for index in range(start, max(start - MAX_HEADLINE_DISTANCE, 0) - 1, -1):
        if tags[index] in HEADING_TAGS:
            return index if tags[index] == "h1" else None
    return None


def _path(element: _Element) -> str:
    return f"{element.depth}:{'>'.join(element.steps)}"
