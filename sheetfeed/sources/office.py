"""Helpers shared by both workbook formats: ZIP package part lookup and number formatting."""

import math
import posixpath
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree
from zipfile import ZipFile

# Pairs of a 1-based row number and that row's cell texts, keyed by 0-based column index.
SparseRows = Iterator[tuple[int, dict[int, str]]]


class WorkbookParts(NamedTuple):
    """The workbook part's name and its related parts, keyed by relationship ID and by type."""

    main: str
    related: dict[str, str]


def find_workbook_parts(package: ZipFile, extension: str) -> WorkbookParts:
    """Find a workbook's parts, requiring its main part to have the given extension."""
    main = _read_relationships(package, "")["officeDocument"]
    if not main.endswith(extension):
        raise ValueError(f"the workbook is in another format: its main part is {main}")
    return WorkbookParts(main, _read_relationships(package, main))


def format_number_text(value: float) -> str | None:
    """Format a double as its shortest plain decimal, without ``.0``; ``None`` if not finite."""
    if value.is_integer() and abs(value) < 1e15:
        return str(int(value))
    if not math.isfinite(value):
        return None
    text = repr(value)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    folder, name = posixpath.split(part)
    parts = {}
    for rel in ElementTree.XML(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts
