"""DuckDB reference SQL for the exact queries, used by the tests to verify the Spark jobs.

Each file is named after its query. A ``{name}`` placeholder expands to another file's SQL as a subquery.
Input tables must be registered as views under their own names, with the session time zone set to UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_sql(name: str) -> str:
    """Return self-contained SQL for the named query, expanding placeholders recursively."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{build_sql(match[1])})", template
    )
