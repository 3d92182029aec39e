"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` folder, one relation per file. They are written
for clarity rather than scale, and the tests validate the Spark jobs against them. A definition can
reference other relations by name.

The event summary and the service-time metrics have no SQL definition. Queries that depend on them
read them as tables, so those queries can also run against a warehouse's stored layers.
"""

import re
from functools import cache
from pathlib import Path

STORED_RELATIONS = ["conversation_journey_event_summary", "service_time_metrics"]


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in files}


def names() -> list[str]:
    """Return the sorted names of all relations that have a SQL definition."""
    return sorted(_load_sql_definitions())


def statement(name: str) -> str:
    """Build a single query for a relation, with its dependencies inlined as CTEs.

    The query reads only the input tables and the relations from :func:`get_stored_inputs`.
    """
    *dependencies, _ = dict.fromkeys(_resolve_dependencies(name))
    if not dependencies:
        return _load_sql_definitions()[name]
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_definitions()[dep]}\n)" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_definitions()[name]}\n)"


def get_stored_inputs(name: str) -> list[str]:
    """Return the :data:`STORED_RELATIONS` that a relation's query reads."""
    return [
        table
        for table in STORED_RELATIONS
        if table in _referenced_relations(statement(name))
    ]


def _referenced_relations(sql: str) -> list[str]:
    return list(dict.fromkeys(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)))


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for dep in _referenced_relations(_load_sql_definitions()[name])
        if dep in _load_sql_definitions()
    ]
    return [
        *(relation for dep in direct_deps for relation in _resolve_dependencies(dep)),
        name,
    ]
