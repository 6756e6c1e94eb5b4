"""Strip, normalize, tokenize and XML-escape free text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))
# The ASCII file, group, record and unit separators, which are stripped like whitespace.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Control characters that XML 1.0 forbids: all below U+0020 except tab, LF and CR.
CONTROL_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
# The predefined XML entities. The ampersand comes first to avoid double escaping.
XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;"}
# Escapes for single-record XML documents, where angle brackets are removed entirely.
FIELD_ESCAPES = {"<": "", ">": "", "&": "&amp;", '"': "&quot;", "'": "&#x27;"}
# Fast path for most cells: printable ASCII without markup or surrounding spaces needs no cleaning.
CLEAN_TEXT_PATTERN = r"\A(?! )[(-;?-~ !#$%=]*+(?<! )\z"


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements sequentially, in the mapping's order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace and separators; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE + SEPARATORS))


def strip_to_null(text: Column) -> Column:
    """Strip the text, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def fold_label(label: Column) -> Column:
    """Lowercase a header label and remove its whitespace, so that variants compare equal."""
    return F.regexp_replace(F.lower(label), f"[{WHITESPACE}]", "")


def clean_text(text: Column, escape: bool = True) -> Column:
    """Escape XML markup, remove control characters and strip whitespace.

    Already escaped text is escaped again. Pass ``escape=False`` for a plain-text target.
    """
    escaped = replace_each(text, XML_ENTITIES) if escape else text
    cleaned = strip(F.regexp_replace(escaped, CONTROL_CHARACTERS, ""))
    return F.when(text.rlike(CLEAN_TEXT_PATTERN), text).otherwise(cleaned)


def unescape_xml(text: Column) -> Column:
    """Reverse the escaping applied by :func:`clean_text`."""
    return replace_each(
        text, {entity: char for char, entity in reversed(XML_ENTITIES.items())}
    )


def clean_xml_string(text: Column) -> Column:
    """Remove angle brackets and escape ampersands and quotes, preserving whitespace."""
    return replace_each(text, FIELD_ESCAPES)


def token_set(text: Column) -> Column:
    """Split the text into sorted, distinct, uppercased ASCII alphanumeric tokens."""
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), "[^A-Za-z0-9]+", " ")
    tokens = F.split(F.upper(normalized), " ")
    return F.sort_array(F.array_distinct(F.array_remove(tokens, "")))
