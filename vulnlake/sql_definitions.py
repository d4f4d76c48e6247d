"""Reference SQL definitions of the queries, for validating their results on another engine.

Each definition is stored next to its query's module as ``<function name>.sql``, in DuckDB's
dialect. It references tables by name and assumes the UTC time zone. A first line of the form
``-- uses: a, b`` declares dependencies on other definitions, which it can query like tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_definition_files(extra_dirs: Sequence[Path] = ()) -> dict[str, Path]:
    """Return the SQL definition files in this package and ``extra_dirs``, keyed by name."""
    roots = (Path(__file__).parent, *extra_dirs)
    return {path.stem: path for root in roots for path in sorted(root.rglob("*.sql"))}


def build_sql_statement(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Build a self-contained statement for definition ``name``, with its dependencies as CTEs."""
    files = find_definition_files(extra_dirs)
    sql_by_name: dict[str, str] = {}
    sorter: TopologicalSorter[str] = TopologicalSorter()
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = files[current].read_text(encoding="utf-8")
        first_line = sql_by_name[current].partition("\n")[0]
        dependencies = (
            first_line[len(_USES_DIRECTIVE) :].replace(",", " ").split()
            if _USES_DIRECTIVE in first_line
            else []
        )
        sorter.add(current, *dependencies)
        pending.extend(
            dependency for dependency in dependencies if dependency not in sql_by_name
        )
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in sorter.static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
