"""What the queries return, stated a second time in DuckDB SQL so that tests can compare the two.

``<query>.sql`` lies beside the query's code. ``sources/shared_terms.sql`` defines the terms that
many of them share, as common table expressions.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SHARED_CTES_PATH = PACKAGE_DIR / "sources" / "shared_terms.sql"


def load_sql_definitions() -> dict[str, str]:
    """Each defined query's name and one self-contained statement over the data folder's tables."""
    files = sorted(set(PACKAGE_DIR.glob("*/*.sql")) - {SHARED_CTES_PATH})
    return {
        file.stem: with_shared_ctes(file.read_text(encoding="utf-8")) for file in files
    }


def with_shared_ctes(query: str) -> str:
    """The query, preceded by the shared terms if it uses any."""
    terms = SHARED_CTES_PATH.read_text(encoding="utf-8")
    names = re.findall(r"^(\w+) AS", terms, re.MULTILINE)
    if not re.search(rf"\b(?:{'|'.join(names)})\b", query):
        return query
    return f"WITH\n{terms}\nSELECT * FROM (\n{query}\n)"
