"""Reference SQL for each exact query, used to verify results on a single machine.

Statements are stored in the ``sql`` folder next to the code they describe. They run on DuckDB
against the staging tables and favour clarity over performance. A statement can reference
another as a table, using its file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        file.stem: file.read_text()
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def get_sql_definition(name: str) -> str:
    """Return the named statement with dependencies inlined, so it only needs the staging tables."""
    return inline_dependencies(statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as common table expressions (CTEs)."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_dependencies(statement).items()
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        if name in statements():
            dependencies |= {
                **_resolve_dependencies(statements()[name]),
                name: statements()[name],
            }
    return dependencies
