"""Tokenize HTML into tags and text in linear time.

The standard library's parser takes quadratic time on unclosed tags and comments, and raises on some
character references. Web crawls contain such pages, and a single one would stall or fail the job.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = range(3)

# As in a browser, an unclosed comment or tag extends to the end of the page.
MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Closing-tag patterns for raw text elements, whose content is not parsed as markup.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("iframe", "noembed", "noframes", "script", "style", "textarea", "title")
}
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokens(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield ``(START, tag, attributes)``, ``(END, tag, "")`` and ``(TEXT, decoded text, "")``."""
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield TEXT, _decoded(html[position : match.start()]), ""
        position, (slash, tag, attributes) = match.end(), match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if not slash:
            yield START, tag, attributes
        if slash or attributes[-2:] in ("/", " /", '"/', "'/"):
            yield END, tag, ""
        elif tag in RAW_TEXT_END_PATTERNS:
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield TEXT, _decoded(html[position:]), ""


def parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in ATTRIBUTE_PATTERN.findall(source)
    }


def _decoded(text: str) -> str:
    return unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
