"""Reference DuckDB SQL queries that define each job's expected output, using views named after the input tables.

The queries favour clear correctness over performance, and the tests compare each job with its reference query. A query
can include another as a subquery with a `${name}` placeholder.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> set[str]:
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def load_sql(name: str) -> str:
    query = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql(match[1]), query)
