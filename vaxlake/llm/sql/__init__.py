"""Reference SQL implementations of some corpus queries, in the DuckDB dialect.

They are not designed to scale. The tests compare each one with the query of the same name, on the
columns that the SQL returns.
"""

from importlib.resources import files


def load_query_sql(name: str) -> str:
    """Load a query's reference SQL, ready to run against the input tables."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
