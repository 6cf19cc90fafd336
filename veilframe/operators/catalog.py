"""A database catalog represented as two DataFrames, which may be too large to collect to the driver."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr

from veilframe import limits
from veilframe.functions.measures import format_size
from veilframe.functions.names import InvalidTableName
from veilframe.functions.text import is_secret_name, redact_text
from veilframe.operators import graphs
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.shaping import (
    Result,
    run_concurrently,
    evaluate_once,
    create_local_df,
)
from veilframe.sources.databases import Database, UnknownTable
from veilframe.sources.jdbc import JdbcDatabase
from veilframe.sources.json_lines import write_json_lines

log = logging.getLogger(__name__)

# Relation kinds that contain user data: table, partitioned table, view, materialized view.
LISTED_KINDS = ("r", "p", "v", "m")
SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")

_INVENTORY_SCHEMA = (
    "table_name string, row_count bigint, column_count int, total_bytes bigint"
)
_READ_ERRORS = (InvalidTableName, UnknownTable, PySparkException, Py4JJavaError)


def try_read_tables(
    database: Database, read_fn: Callable[[str], Result], names: Sequence[str]
) -> list[Result | None]:
    """Call ``read_fn`` on each table name concurrently. Unreadable tables yield None without failing the others."""

    def try_read(name: str) -> Result | None:
        try:
            return read_fn(name)
        except _READ_ERRORS as error:
            log.warning("Cannot read table %s: %s", name, type(error).__name__)
            return None

    return run_concurrently(database.spark, try_read, names)


def table_inventory(database: Database, names: list[str] | None = None) -> DataFrame:
    """Return the exact row count, column count and size in bytes of the named tables (all tables by default).

    Unreadable tables are included with null metrics.
    """
    names = sorted(map(str, database.table_names()) if names is None else names)
    rows = [
        (name, *(metrics or ()))
        for name, metrics in zip(
            names, try_read_tables(database, database.measure, names)
        )
    ]
    return create_local_df(database.spark, rows, _INVENTORY_SCHEMA)


def inventory_by_url(
    spark: SparkSession,
    url: str,
    output_path: str,
    schema: str | None = None,
    timeout_ms: int = limits.STATEMENT_TIMEOUT_MS,
) -> DataFrame:
    """Build an inventory of a JDBC database from its stored row estimates and sizes, and write it as JSON Lines.

    Only relations without an estimate are counted. The result is null if that count fails or times out.
    """
    database = JdbcDatabase(spark, url, timeout_ms=timeout_ms)
    inventory_df = list_relations(database.relations(), database, schema).drop(
        "table_comment"
    )
    write_json_lines(inventory_df, output_path)
    return inventory_df


def listed(relations: DataFrame) -> DataFrame:
    """Filter to the listed relations: tables and views outside the system schemas."""
    return relations.filter(
        col("kind").isin(*LISTED_KINDS) & ~col("schema_name").isin(*SYSTEM_SCHEMAS)
    )


def list_relations(
    relations: DataFrame, database: Database, schema: str | None = None
) -> DataFrame:
    """Return each listed relation's row estimate, bytes, human-readable size and comment, sorted by schema and name.

    A relation without statistics is counted exactly if it exists in the database, and has a null estimate otherwise.
    """
    listed_df = listed(relations)
    if schema is not None:
        listed_df = listed_df.filter(col("schema_name") == schema)
    listed_df = listed_df.withColumns(
        {
            "stored": expr("if(row_estimate >= 0, row_estimate, NULL)"),
            "name": _qualified_name(),
        }
    )
    missing_stats = (
        listed_df.filter("stored IS NULL")
        .join(_table_names_df(database), "name", "left_semi")
        .select("name")
        .collect()
    )
    names = list({row.name for row in missing_stats})
    row_counts = zip(names, try_read_tables(database, database.count, names))
    return (
        listed_df.join(
            create_local_df(
                database.spark, row_counts, "name string, row_count bigint"
            ),
            "name",
            "left",
        )
        .select(
            "schema_name",
            "table_name",
            coalesce("stored", "row_count").alias("row_estimate"),
            col("row_count").isNotNull().alias("row_estimate_exact"),
            "total_bytes",
            format_size(col("total_bytes")).alias("size"),
            "table_comment",
        )
        .orderBy("schema_name", "table_name")
    )


@dataclass(frozen=True)
class Catalog:
    """Metadata for declared relations and their columns.

    ``relations`` has ``table_id, schema_name, table_name, kind, row_estimate, total_bytes, table_comment``.
    ``columns`` has ``table_id, ordinal, column_name, data_type, is_nullable, column_default, max_length, pk_position,
    ref_table_id, ref_column``.
    """

    relations: DataFrame
    columns: DataFrame

    def descriptions(self, condition: Column | str = "true") -> DataFrame:
        """Return the columns, primary key and foreign keys of each listed relation matching ``condition``.

        Foreign keys that reference a missing relation are omitted.
        """
        ref_tables = self.relations.select(
            col("table_id").alias("ref_table_id"), _qualified_name().alias("to_table")
        )
        columns = skew_aware_join(
            self.columns, ref_tables, ["ref_table_id"], spread_by="table_id"
        )
        columns_by_table = columns.groupBy("table_id").agg(
            expr("""sort_array(collect_list(struct(
                    ordinal,
                    pk_position,
                    struct(column_name AS name, data_type, is_nullable = 'YES' AS nullable, column_default, max_length)
                        AS declared,
                    struct(column_name AS from_column, to_table, ref_column AS to_column) AS link
                ))) AS entries""")
        )
        relations = (
            listed(self.relations)
            .filter(condition)
            .select("table_id", _qualified_name().alias("qualified_name"))
        )
        joined_df = relations.join(columns_by_table, "table_id", "left").withColumn(
            "entries", expr("nvl(entries, array())")
        )
        return joined_df.selectExpr(
            "table_id",
            "qualified_name",
            "entries.declared AS column_list",
            """sort_array(transform(
                filter(entries, entry -> entry.pk_position IS NOT NULL),
                entry -> named_struct('place', entry.pk_position, 'ordinal', entry.ordinal, 'name', entry.declared.name)
            )).name AS primary_key""",
            "filter(entries.link, link -> link.to_table IS NOT NULL) AS foreign_keys",
        )

    def held_names(
        self, database: Database, condition: Column | str = "true"
    ) -> list[str]:
        """Return the qualified names of listed relations that match ``condition`` and exist in the database."""
        names_df = (
            listed(self.relations)
            .filter(condition)
            .select(_qualified_name().alias("name"))
        )
        return [
            row.name
            for row in names_df.join(_table_names_df(database), "name", "left_semi")
            .distinct()
            .collect()
        ]

    def key_columns(self, database: Database) -> DataFrame:
        """Return the primary and foreign key columns of the tables that exist in the database.

        A foreign key is included only if its referenced table, ``to_table``, also exists there.
        """
        existing_tables = self.relations.select(
            "table_id", _qualified_name().alias("name")
        ).join(_table_names_df(database), "name", "left_semi")
        columns = self.columns.join(
            existing_tables.selectExpr("table_id", "name AS table_name"), "table_id"
        )
        ref_tables = existing_tables.selectExpr(
            "table_id AS ref_table_id", "name AS to_table"
        )
        return (
            columns.join(ref_tables, "ref_table_id", "left")
            .filter("pk_position IS NOT NULL OR to_table IS NOT NULL")
            .select(
                "table_name",
                "column_name",
                "ordinal",
                "pk_position",
                "to_table",
                "ref_column",
            )
        )

    def secret_columns(self) -> DataFrame:
        """Return the secret columns of listed relations, identified by column name."""
        return (
            self._secret_named()
            .join(listed(self.relations), "table_id")
            .select(
                "table_id",
                "ordinal",
                "schema_name",
                "table_name",
                "column_name",
                "data_type",
            )
        )

    def secret_column_counts(self) -> DataFrame:
        """Return the ``secret_columns`` count for every relation, regardless of kind."""
        counts = self._secret_named().groupBy("table_id").count()
        return self.relations.join(counts, "table_id", "left").selectExpr(
            "schema_name", "table_name", "table_id", "nvl(count, 0) AS secret_columns"
        )

    def redacted_texts(self) -> DataFrame:
        """Redact table comments and column defaults, returning only those that changed."""
        comments = self.relations.selectExpr(
            "table_id", "'comment' AS place", "0 AS ordinal", "table_comment AS raw"
        )
        defaults = self.columns.selectExpr(
            "table_id", "'default' AS place", "ordinal", "column_default AS raw"
        )
        texts = comments.unionByName(defaults).filter("raw IS NOT NULL")
        return (
            evaluate_once(texts, redacted_text=redact_text(col("raw")))
            .filter("redacted_text != raw")
            .drop("raw")
        )

    def related_groups(self) -> DataFrame:
        """Return the lowest id and size of each listed relation's connected component in the foreign key graph."""
        roots = graphs.find_component_roots(self._links()).toDF("table_id", "group_id")
        group_sizes = roots.groupBy("group_id").agg(
            (count("*") + 1).alias("group_size")
        )
        members = (
            self._ids()
            .join(roots, "table_id", "left")
            .withColumn("group_id", expr("nvl(group_id, table_id)"))
        )
        members_with_size = skew_aware_join(
            members, group_sizes, ["group_id"], spread_by="table_id"
        )
        return members_with_size.selectExpr(
            "table_id", "group_id", "nvl(group_size, 1) AS group_size"
        )

    def secret_distances(self) -> DataFrame:
        """For each listed relation, return the id of the nearest one with a secret column and its distance in joins."""
        secret_tables = self.secret_columns().select(col("table_id").alias("node"))
        nearest = graphs.find_nearest_origins(self._links(), secret_tables).toDF(
            "table_id", "hops", "nearest_table_id"
        )
        return self._ids().join(nearest, "table_id", "left")

    def copy_order(self) -> DataFrame:
        """Assign each listed relation a topological level, so that parents are copied before their children.

        Relations that are part of a cycle, or depend on one, have no level and are marked ``blocked``.
        """
        edges = self._links()
        parent_counts = edges.groupBy(col("source").alias("table_id")).count()
        depths = graphs.compute_max_depths(edges).toDF("table_id", "depth")
        return (
            self._ids()
            .join(parent_counts, "table_id", "left")
            .join(depths, "table_id", "left")
            .selectExpr(
                "table_id",
                "CAST(nvl(count, 0) AS INT) AS parent_count",
                "nvl2(count, depth, 0) AS copy_level",
            )
            .withColumn("blocked", col("copy_level").isNull())
        )

    def _ids(self, alias: str = "table_id") -> DataFrame:
        return listed(self.relations).select(col("table_id").alias(alias))

    def _secret_named(self) -> DataFrame:
        return self.columns.filter(is_secret_name(col("column_name")))

    def _links(self) -> DataFrame:
        """Return distinct ``source, target`` foreign key edges between listed relations, excluding self-references."""
        edges = self.columns.selectExpr(
            "table_id AS source", "ref_table_id AS target"
        ).filter("source != target")
        edges = skew_aware_join(
            edges, self._ids("target"), ["target"], spread_by="source", how="left_semi"
        )
        return edges.join(self._ids("source"), "source", "left_semi").distinct()


def _table_names_df(database: Database) -> DataFrame:
    return create_local_df(
        database.spark, [[str(name)] for name in database.table_names()], "name string"
    )


def _qualified_name() -> Column:
    return concat_ws(".", "schema_name", "table_name")
