"""Column functions for file names and extensions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_extension(name: Column, extensions: Sequence[str]) -> Column:
    """Check whether the name ends with one of ``extensions``, ignoring case.

    An empty sequence matches any name.
    """
    return name.rlike(rf"(?iu)(?:{'|'.join(map(re.escape, extensions))})\z")


def format_from_extension(name: Column) -> Column:
    """Infer the file format (``xlsb`` or ``xlsm``) from the extension; null for any other."""
    return F.when(has_extension(name, [".xlsb"]), "xlsb").when(
        has_extension(name, [".xlsm"]), "xlsm"
    )


def derive_output_name(name: Column, folder: str | None = None) -> Column:
    """Derive the staged CSV's name by replacing every lowercase ``.xlsb`` with ``.csv``."""
    renamed = F.replace(name, F.lit(".xlsb"), F.lit(".csv"))
    return F.concat(F.lit(f"{folder}/"), renamed) if folder else renamed
