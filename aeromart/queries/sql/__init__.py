"""Independent DuckDB SQL reference implementations of the queries, over the same extracts.

A SQL file declares its dependencies on other files in its first line: ``-- uses: a, b``.
The placeholder ``{a of b}`` expands to query ``a`` with ``b`` as its measurements table.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Free-text and file-count columns that the reference SQL omits.
COLUMNS_NOT_IN_SQL = {
    "validate_rows": ["message"],
    "load_audit": ["message"],
    "load_findings": ["message"],
    "maintain_tables": ["files_before", "files_after"],
    "source_corrections": ["written_rows", "written_sources"],
}
# SQL cannot decode HTML entities or decompose Unicode, so the caller registers these UDFs.
LABEL_FUNCTIONS = ("plain_label", "label_code")

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    filenames = [entry.name for entry in files(__name__).iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the self-contained SQL for the named query."""
    return with_dependencies(_text(name))


def is_standalone(name: str) -> bool:
    """Return whether the query has reference SQL that produces every column without UDFs."""
    if name not in names() or name in COLUMNS_NOT_IN_SQL:
        return False
    return not any(f"{function}(" in statement(name) for function in LABEL_FUNCTIONS)


def with_dependencies(sql: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_text(name)})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    first_line = sql.strip().splitlines()[0]
    if not first_line.startswith(_DEPENDENCY_PREFIX):
        return []
    dependencies = []
    for name in first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split():
        dependencies += [*_resolve_dependencies(_text(name)), name]
    return list(dict.fromkeys(dependencies))


def _text(name: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return f"(WITH measurements AS (FROM {match[2]}) FROM ({statement(match[1])}))"

    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{(\w+) of (\w+)\}", expand_placeholder, template)
