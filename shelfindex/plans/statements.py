"""Reference implementations of the queries in DuckDB SQL, used to validate their results independently.

Each file in ``sql/`` contains one SELECT over the input tables. A ``-- uses: a, b`` header on the first
line declares its dependencies: other SQL files that it references as tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
_USES_PREFIX = "-- uses:"


def statement(name: str) -> str:
    """Return the named SQL file as a self-contained statement."""
    return assemble_query(_read_sql_file(name))


def assemble_query(select_sql: str) -> str:
    """Prepend a SELECT's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        first_line = sql.partition("\n")[0]
        for name in (
            first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
            if first_line.startswith(_USES_PREFIX)
            else []
        ):
            if name not in ctes:
                resolve_dependencies(_read_sql_file(name))
                ctes[name] = _read_sql_file(name)

    resolve_dependencies(select_sql)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in {**ctes, "result": select_sql}.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM result"


def _read_sql_file(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
