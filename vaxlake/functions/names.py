"""Helpers for naming temporary columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, base_name: str, *other_dfs: DataFrame) -> str:
    """Return a name that doesn't collide with any column of `df` or `other_dfs`, ignoring case."""
    existing_names = {
        name.lower() for table in (df, *other_dfs) for name in table.columns
    }
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name
