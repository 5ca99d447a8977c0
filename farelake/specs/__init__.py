"""Reference DuckDB SQL that defines each query's expected result, used to verify the Spark jobs.

Each query's spec is stored next to its code, in ``<package>/sql/<query>.sql``, and reads the input
tables by name. ``${name}`` expands to another spec, or to one of the shared SQL fragments in this
directory. The specs favour readability over performance and return timestamps in UTC.
"""

from __future__ import annotations

import re
from pathlib import Path

_SPECS_DIR = Path(__file__).parent
_QUERY_SQL_PATHS = {
    path.stem: path for path in sorted(_SPECS_DIR.parent.glob("*/sql/*.sql"))
}
_FRAGMENT_SQL_PATHS = {path.stem: path for path in _SPECS_DIR.glob("*.sql")}


def load_spec(name: str) -> str:
    """Load the SQL for a query or shared fragment, expanding placeholders recursively."""
    template = {**_FRAGMENT_SQL_PATHS, **_QUERY_SQL_PATHS}[name].read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: load_spec(match[1]), template)


def load_all_specs() -> dict[str, str]:
    """Load the SQL for every query whose result can be specified exactly, keyed by query name."""
    return {name: load_spec(name) for name in _QUERY_SQL_PATHS}
