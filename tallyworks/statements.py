"""Reference SQL implementations of the queries.

Each subject package stores them in its ``sql`` folder. They use the DuckDB dialect and read views
named after the tables. They favor clarity over scale, and tests check the Spark code against them.
"""

from importlib import resources


def read_statement(subject: str, name: str) -> str:
    """Return the SQL for the function ``name`` in a subject's ``queries``, or its ``headline``."""
    path = resources.files(f"tallyworks.{subject}") / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8")
