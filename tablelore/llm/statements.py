"""Reference DuckDB SQL for the corpus jobs. Tests verify that the SQL and the jobs agree."""

from importlib.resources import files


def get_sql_statement(job: str) -> str:
    """Return a job's SQL statement, which queries views named after the input tables."""
    return (files("tablelore.llm") / "sql" / f"{job}.sql").read_text(encoding="utf-8")
