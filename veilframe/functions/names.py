"""Parse and validate table names: ``schema.table``, or an unqualified name in the default schema."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, split, struct, when

from veilframe.functions.patterns import WORD

DEFAULT_SCHEMA = "public"


class InvalidTableName(ValueError):
    """Raised when a table name contains characters that could escape a path or a quoted identifier."""


class TableName(NamedTuple):
    schema: str
    table: str

    @classmethod
    def parse(cls, name: str, default_schema: str = DEFAULT_SCHEMA) -> "TableName":
        """Parse a name into schema and table, allowing only Unicode letters, numbers and underscores in each."""
        match = re.fullmatch(r"(?:(\w*)\.)?(\w*)", name)
        if match is None:
            raise InvalidTableName(
                f"{name!r} is not a table name: use letters, numbers, underscores and one dot"
            )
        return cls(*match.groups(default_schema))

    def __str__(self) -> str:
        return f"{self.schema}.{self.table}"


def is_valid_table_name(name: Column) -> Column:
    """Return whether :meth:`TableName.parse` would accept the name."""
    return name.rlike(rf"^{WORD}*+(?:\.{WORD}*+)?\z")


def split_table_name(name: Column) -> Column:
    """Split a name at the first dot into ``struct<schema_name, table_name>``."""
    parts = when(name.contains("."), split(name, r"\.", 2)).otherwise(
        array(lit(DEFAULT_SCHEMA), name)
    )
    return struct(parts[0].alias("schema_name"), parts[1].alias("table_name"))
