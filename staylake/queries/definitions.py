"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

Each file in ``sql/`` defines the relation of the same name. It may read the raw tables and any
relations that it declares as dependencies in a ``-- reads:`` comment.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_DEPENDENCY_PATTERN = re.compile(r"^-- reads: (.+)$", re.MULTILINE)


def list_relations() -> list[str]:
    filenames = (path.name for path in files(__package__).joinpath("sql").iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def read_sql(relation: str) -> str:
    """Read the SQL file that defines ``relation``."""
    return (
        files(__package__)
        .joinpath("sql", f"{relation}.sql")
        .read_text(encoding="utf-8")
    )


def parse_dependencies(sql: str) -> list[str]:
    return [
        name for line in _DEPENDENCY_PATTERN.findall(sql) for name in line.split(", ")
    ]


def inline_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as CTEs, so it needs only the raw tables."""
    graph, pending = {}, parse_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = parse_dependencies(read_sql(name))
            pending += graph[name]
    ctes = [
        f"{name} AS (\n{read_sql(name)})"
        for name in TopologicalSorter(graph).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def build_relation_sql(relation: str) -> str:
    """Build a single SQL statement that computes ``relation`` from the raw tables."""
    return inline_dependencies(read_sql(relation))
