"""DuckDB reference queries that express each job in plain SQL. Tests validate the jobs against them.

The queries live in the ``sql`` folders next to the jobs. A file may start with ``-- uses: a, b`` to
reference other files as CTEs. Files whose names start with an underscore are helper CTEs only.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_DIRECTIVE = "-- uses:"


def _list_sql_files() -> dict[str, Traversable]:
    folders = [
        files(package) / "sql" for package in ("tablelore.plans", "tablelore.streaming")
    ]
    return {
        path.name.removesuffix(".sql"): path
        for folder in folders
        for path in folder.iterdir()
    }


def names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(name for name in _list_sql_files() if not name.startswith("_"))


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _list_sql_files()[name].read_text(encoding="utf-8")
    ctes = {}
    if sql.startswith(_USES_DIRECTIVE):
        header, _, sql = sql.partition("\n")
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            ctes |= _load_with_dependencies(dependency.strip())
    return ctes | {name: sql}


def build_statement(name: str) -> str:
    """Build a job's self-contained SQL statement over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
