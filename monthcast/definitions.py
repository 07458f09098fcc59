"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

The files are in the ``sql`` directory next to each job's code. They specify the expected results without regard to
performance, and the tests validate the Spark jobs against them. A file declares its dependencies with a
``-- uses: a, b`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_definitions()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def names() -> list[str]:
    return sorted(_load_sql_definitions())


def build_statement(name: str) -> str:
    """Build a query over views of the input tables, with the definition and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_definitions()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
