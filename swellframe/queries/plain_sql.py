"""Reference implementations in plain DuckDB SQL, used to validate query results.

Each file in ``sql/`` is one ``SELECT`` over the input tables and other files, which it references
by name as tables. The SQL favours clear correctness over performance. Timestamps are UTC.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__package__).joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    sql_by_name = definitions()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            dep
            for dep in _SOURCE_TABLE_PATTERN.findall(sql_by_name[current])
            if dep in sql_by_name
        ]
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
