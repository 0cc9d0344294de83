"""Reference queries in plain DuckDB SQL that define each job's expected output for tests.

Each statement is stored in the ``sql`` folder of its job's package and named after what it computes.
It references input tables and other statements by name. ``FROM area_profiles(income_brackets =>
other)`` references a statement with ``other`` substituted for one of its upstream tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

TABLE_REF_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)(?:\(((?:\s*\w+ => \w+,?)+)\s*\))?")


@cache
def available() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def compose_query(name: str) -> str:
    """Build a self-contained query for a statement, including its dependencies as CTEs."""
    alias_by_sql: dict[str, str] = {}

    def resolve_table(table: str, overrides: dict[str, str]) -> str:
        def rewrite_reference(match: re.Match) -> str:
            local_overrides = {
                old: resolve_table(new, overrides)
                for old, new in re.findall(r"(\w+) => (\w+)", match[3] or "")
            }
            return f"{match[1]} {resolve_table(match[2], overrides | local_overrides)}"

        if table in overrides or table not in available():
            return overrides.get(table, table)
        sql = TABLE_REF_PATTERN.sub(rewrite_reference, available()[table])
        return alias_by_sql.setdefault(sql, f"{table}_{len(alias_by_sql)}")

    result_alias = resolve_table(name, {})
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for sql, alias in alias_by_sql.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {result_alias}"
