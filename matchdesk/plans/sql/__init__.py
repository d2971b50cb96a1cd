"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are deliberately brute force and independent of the Spark code. They document the
expected results and serve as test oracles; no job runs them. A ``{{name}}`` placeholder expands to
the statement in ``name.sql``, whose table names resolve in the scope where it is inlined.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``name.sql`` with all placeholders expanded."""
    return expand_placeholders(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_placeholders(sql: str) -> str:
    """Replace each ``{{name}}`` with that statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
