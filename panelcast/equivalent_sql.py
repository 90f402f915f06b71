"""Reference queries in DuckDB SQL for validating job output.

Each statement is a file in a ``sql`` directory next to the jobs and reads the input tables by name. A header
line ``-- uses: a, b as c`` includes other files as common table expressions (CTEs). The first definition
of a name takes precedence, so ``as`` lets a statement override the inputs of its dependencies.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_PACKAGES = ["panelcast.plans", "panelcast.plans.steps", "panelcast.streaming"]
_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = (
        file
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def list_statement_names() -> set[str]:
    return set(_load_statements())


def _resolve_dependencies(statement: str, ctes: dict[str, str]) -> None:
    header = statement.partition("\n")[0]
    for entry in (
        header.removeprefix(_USES_PREFIX).split(",")
        if header.startswith(_USES_PREFIX)
        else ()
    ):
        source, _, alias = entry.strip().partition(" as ")
        if (name := alias or source) not in ctes:
            _resolve_dependencies(_load_statements()[source], ctes)
            ctes[name] = _load_statements()[source]


def build_sql(name: str) -> str:
    """Build a self-contained query for statement ``name``, with its dependencies included as CTEs."""
    statement, ctes = _load_statements()[name], {}
    _resolve_dependencies(statement, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{body})"
        for cte_name, body in {**ctes, "result": statement}.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM result"
