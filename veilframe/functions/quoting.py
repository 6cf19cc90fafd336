"""Quote and escape arbitrary identifiers and string literals for Spark SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def sql_name(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, without treating dots as nested field access."""
    return col(sql_name(name))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``, ignoring case."""
    existing_names = {column_name.lower() for df in dfs for column_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
