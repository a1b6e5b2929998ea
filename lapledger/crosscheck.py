"""DuckDB reference queries, stored alongside the jobs, that compute the same results independently.

The queries use plain window functions and joins without the jobs' optimizations for scale, so they
serve as a readable specification and as a cross-check on small datasets. They expect the source
tables as views. A SQL file declares its dependencies with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def statement_files() -> dict[str, Path]:
    """Return the SQL file paths keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_sql_statement(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = statement_files()[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
