"""Database abstractions for accessing tables by name. Names are validated before any data is read."""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from veilframe.functions.names import DEFAULT_SCHEMA, TableName
from veilframe.functions.quoting import sql_name
from veilframe.plans.shaping import run_concurrently, create_local_df
from veilframe.sources.files import Files


class UnknownTable(LookupError):
    """Raised when a table name is valid but the table does not exist."""


class TableStatistics(NamedTuple):
    row_estimate: int | None = None
    total_bytes: int | None = None
    comment: str | None = None


class DeclaredColumn(NamedTuple):
    name: str
    data_type: str
    nullable: bool
    default: str | None
    max_length: int | None

    @classmethod
    def of(cls, field: StructField) -> "DeclaredColumn":
        match = re.fullmatch(
            r"(?:var)?char\((\d+)\)",
            field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", ""),
        )
        data_type, max_length = (
            (match[0], int(match[1]))
            if match
            else (field.dataType.simpleString(), None)
        )
        return cls(
            field.name,
            data_type,
            field.nullable,
            field.metadata.get("CURRENT_DEFAULT"),
            max_length,
        )


class Index(NamedTuple):
    name: str
    columns: Sequence[str]
    is_unique: bool


class ForeignKey(NamedTuple):
    """Foreign key whose ``columns`` reference ``to_columns`` of ``to_table``, matched by position."""

    columns: Sequence[str]
    to_table: str
    to_columns: Sequence[str]


class Database(ABC):
    """Collection of tables addressed by ``schema.table`` or by unqualified name."""

    def __init__(self, spark: SparkSession, default_schema: str = DEFAULT_SCHEMA):
        self.spark = spark
        self.default_schema = default_schema

    @abstractmethod
    def table_names(self) -> list[TableName]:
        """Return all table names, sorted by schema and name."""

    @abstractmethod
    def _read(self, name: TableName) -> DataFrame: ...

    def _has(self, name: TableName) -> bool:
        return name in self.table_names()

    def _statistics(self, name: TableName) -> TableStatistics:
        return TableStatistics()

    def relations(self) -> DataFrame:
        """Return metadata for every table in the catalog's relations format, without scanning any data."""
        names = self.table_names()
        statistics = run_concurrently(self.spark, self._statistics, names)
        return create_local_df(
            self.spark,
            [
                (*name, "r", *table_stats)
                for name, table_stats in zip(names, statistics)
            ],
            "schema_name string, table_name string, kind string, row_estimate bigint, total_bytes bigint, "
            "table_comment string",
        )

    def resolve(self, name: str) -> TableName:
        """Return the fully qualified name of an existing table."""
        parsed = TableName.parse(name, self.default_schema)
        if not (all(parsed) and self._has(parsed)):
            raise UnknownTable(f"There is no table {parsed}")
        return parsed

    def table(self, name: str) -> DataFrame:
        """Return the named table as a DataFrame with all rows and columns."""
        return self._read(self.resolve(name))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Load several tables concurrently and return them keyed by name."""
        return dict(zip(names, run_concurrently(self.spark, self.table, names)))

    def count(self, name: str) -> int:
        """Return the table's exact row count."""
        return self.table(name).count()

    def measure(self, name: str) -> tuple[int, int, int | None]:
        """Return the table's exact row count, column count and total file size in bytes (None if it has no files)."""
        df = self.table(name)
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
        ]
        size = (
            self.spark.read.format("binaryFile")
            .load(paths)
            .groupBy()
            .sum("length")
            .first()[0]
            if paths
            else None
        )
        return df.count(), len(df.columns), size

    def columns(self, name: str) -> Sequence[DeclaredColumn]:
        """Return the table's column definitions in schema order, without reading any rows."""
        return [DeclaredColumn.of(field) for field in self.table(name).schema]

    def indexes(self, name: str) -> Sequence[Index]:
        """Return the table's indexes, or an empty sequence if the source does not support them."""
        return ()

    def primary_key(self, name: str) -> Sequence[str]:
        """Return the declared primary key columns, or an empty sequence if the source does not support keys."""
        return ()

    def foreign_keys(self, name: str) -> Sequence[ForeignKey]:
        """Return the table's declared foreign keys."""
        return ()


class ParquetFolder(Database):
    """Parquet tables stored at ``<folder>/<table>.parquet`` (default schema) or ``<folder>/<schema>/<table>.parquet``.

    Each table is a single file or a directory of files. If ``only`` is given, all other tables are hidden.
    """

    _SUFFIX = ".parquet"

    def __init__(
        self, spark: SparkSession, folder: str, only: Collection[str] | None = None
    ):
        super().__init__(spark)
        self._only = None if only is None else set(map(TableName.parse, only))
        self.folder = str(folder).rstrip("/")
        self._files = Files(spark, self.folder)

    def table_names(self) -> list[TableName]:
        other_schemas = [
            name
            for name in self._files.names(self.folder)
            if re.fullmatch(r"[^\W_]\w*", name)
        ]
        tables = [
            TableName(schema, name.removesuffix(self._SUFFIX))
            for schema in {self.default_schema, *other_schemas}
            for name in self._files.names(self._schema_folder(schema))
            if name.endswith(self._SUFFIX)
        ]
        return sorted(filter(self._is_shown, tables))

    def path(self, name: str) -> str:
        """Return the storage path of the named table."""
        return self._path(self.resolve(name))

    def _schema_folder(self, schema: str) -> str:
        return (
            self.folder if schema == self.default_schema else f"{self.folder}/{schema}"
        )

    def _path(self, name: TableName) -> str:
        return f"{self._schema_folder(name.schema)}/{name.table}{self._SUFFIX}"

    def _is_shown(self, name: TableName) -> bool:
        return self._only is None or name in self._only

    def _has(self, name: TableName) -> bool:
        return self._is_shown(name) and self._files.exists(self._path(name))

    def _statistics(self, name: TableName) -> TableStatistics:
        return TableStatistics(total_bytes=self._files.size(self._path(name)))

    def _read(self, name: TableName) -> DataFrame:
        return self.spark.read.parquet(self._path(name))


class SparkCatalog(Database):
    """Tables and views in the session's current catalog. Unqualified names resolve to the current database."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, spark.catalog.currentDatabase())

    def table_names(self) -> list[TableName]:
        return sorted(
            TableName(schema.name, table.tableName)
            for schema in self.spark.catalog.listDatabases()
            for table in self.spark.sql(
                f"SHOW TABLES IN {sql_name(schema.name)}"
            ).collect()
            if not table.isTemporary
        )

    def _has(self, name: TableName) -> bool:
        return self.spark.catalog.tableExists(".".join(map(sql_name, name)))

    def _statistics(self, name: TableName) -> TableStatistics:
        metadata_json = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {'.'.join(map(sql_name, name))} AS JSON"
        ).first()[0]
        metadata = json.loads(metadata_json)
        stats = metadata.get("statistics", {})
        return TableStatistics(
            stats.get("num_rows"), stats.get("size_in_bytes"), metadata.get("comment")
        )

    def _read(self, name: TableName) -> DataFrame:
        return self.spark.table(".".join(map(sql_name, name)))
