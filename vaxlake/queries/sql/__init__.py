"""Reference SQL implementations of the queries, in the DuckDB dialect.

They express the same logic as the Spark code as directly as possible, without regard for scale, so
tests can compare the two. `<query>.sql` defines a query. `views/<name>.sql` defines a shared view,
and a statement declares the views it depends on with a `-- uses: <name>, <name>` line.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_sql(name: str) -> str:
    """Return a query's SQL with its views inlined as CTEs, ready to run on the input tables."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    views = _resolve_views(sql)
    if not views:
        return sql
    ctes = ",\n".join(f"{view} AS (\n{body})" for view, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_views(sql: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in dependencies.split(", "):
            body = (_SQL_FOLDER / "views" / f"{name}.sql").read_text(encoding="utf-8")
            views |= _resolve_views(body) | {name: body}
    return views
