"""Loader for the DuckDB SQL files stored alongside the queries as independent reference implementations.

A statement can declare dependencies: a first line of `-- uses: a, b` makes `a.sql` and `b.sql` available to
it as CTEs. Files whose names start with an underscore are used only as dependencies.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def load_statements() -> dict[str, str]:
    """Return each query's self-contained SQL, which reads from views named after the input tables."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }
    return {
        name: _assemble_sql(name, sql_by_name)
        for name in sql_by_name
        if not name.startswith("_")
    }


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    header = sql_by_name[name].partition("\n")[0]
    deps = (
        header.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
        if header.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte
                    for dep in deps
                    for cte in _resolve_dependencies(dep, sql_by_name)
                ),
                name,
            ]
        )
    )


def _assemble_sql(name: str, sql_by_name: dict[str, str]) -> str:
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in _resolve_dependencies(name, sql_by_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
