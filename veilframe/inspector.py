"""Database inspection tools for users and agents: list, describe, sample, query and explain."""

import json
import re
import time
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from veilframe import limits
from veilframe.functions.names import TableName
from veilframe.functions.text import redact_text
from veilframe.operators.catalog import Catalog, list_relations
from veilframe.operators.description import describe, describe_relations
from veilframe.operators.redaction import Toggle, is_enabled, redact_if
from veilframe.operators.sampling import cap_limit, head_sample, random_sample
from veilframe.operators.statement_audit import classify
from veilframe.plans.deadline import deadline
from veilframe.plans.explain import plan_steps
from veilframe.plans.guarded import NotAQuery, UnsafeStatement, read_only_query
from veilframe.plans.shaping import (
    run_concurrently,
    materialize_head,
    create_local_df,
    top_rows,
)
from veilframe.sources.databases import Database, ForeignKey
from veilframe.sources.files import Files
from veilframe.sources.json_lines import with_json_column
from veilframe.sources.replacement import CURRENT_PARTITION, replacing

_COLUMNS_SCHEMA = "column_name string, ordinal int, data_type string, nullable boolean, column_default string, max_length int"
_INDEXES_SCHEMA = "index_name string, columns array<string>, is_unique boolean"
_OUTCOMES_SCHEMA = "request_no int, outcome string, row_count bigint, truncated boolean, message string"
_ORDER_BY = re.compile(r"\border\s+by\b", re.IGNORECASE)
_REJECTION_MESSAGES = {
    "empty": "The statement is empty",
    "multiple_statements": "Only one statement may be sent at a time",
    "bad_lead": "A read-only statement cannot start with {lead}",
    "forbidden_keyword": "A read-only statement cannot contain {forbidden}",
}


class StatementFailed(RuntimeError):
    """Raised when a statement fails at runtime. The message includes the error class but no data values."""


def summarize_error(error: Exception, redacted: bool) -> str:
    """Return a one-line error summary.

    Spark runtime errors can include cell values, so only their error class is reported when ``redacted`` is set.
    """
    if (
        not redacted
        or isinstance(error, AnalysisException)
        or not isinstance(error, PySparkException | Py4JJavaError)
    ):
        return str(error).strip().partition("\n")[0]
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return f"The statement failed with {condition or 'an error'} while it ran"


@dataclass(frozen=True)
class Reply:
    """A materialized result of at most ``max_rows`` rows, as both a local DataFrame and JSON objects."""

    rows: DataFrame
    objects: Sequence[str]
    max_rows: int

    @property
    def row_count(self) -> int:
        return len(self.objects)

    @property
    def truncated(self) -> bool:
        """Whether the row limit was reached. Also true for a complete result of exactly ``max_rows`` rows."""
        return self.row_count == self.max_rows

    def to_json(self) -> str:
        rows = ",\n".join(self.objects)
        return f'{{"row_count": {self.row_count}, "rows": [\n{rows}\n], "truncated": {json.dumps(self.truncated)}}}\n'

    def write(self, spark: SparkSession, target: str) -> str:
        """Write the reply to ``target``, overwriting the previous one, and return the file path."""
        with replacing(spark, target) as staging_dir:
            Files(spark, target).write_text(
                f"{staging_dir}/{CURRENT_PARTITION}/reply.json", self.to_json()
            )
        return f"{target}/{CURRENT_PARTITION}/reply.json"


class StatementOutcome(NamedTuple):
    """A statement's final status: ``ok`` with a reply, or ``rejected``, ``timeout`` or ``error`` with a message."""

    outcome: str
    reply: Reply | None
    message: str | None
    elapsed_ms: int


@dataclass(frozen=True)
class Inspector:
    """Read-only database access with a shared policy for redaction and query limits.

    ``redact``: whether to redact all output; off by default.
    ``max_rows``: the row limit for samples and query results.
    ``redacted_views``: run queries against redacted tables, so aliasing or filtering on a secret cannot leak it.
    ``strict``: also require the keyword check, which rejects ``'DELETE'`` even inside a string literal.
    ``timeout_ms``: the total timeout for a call to :meth:`answer` or :meth:`fetch`; 0 or None disables it.
    ``json_columns``: per table, the string columns to redact as JSON whenever that table's rows are returned.
    """

    database: Database
    redact: Toggle = None
    max_rows: int = limits.MAX_ROWS
    redacted_views: bool = False
    strict: bool = False
    timeout_ms: int | None = limits.STATEMENT_TIMEOUT_MS
    json_columns: Mapping[str, Collection[str]] = field(default_factory=dict)

    def list_tables(
        self, schema: str | None = None, relations: DataFrame | None = None
    ) -> DataFrame:
        """List tables with estimated row count, size and comment, from a catalog's ``relations`` or the database."""
        tables_df = list_relations(
            self.database.relations() if relations is None else relations,
            self.database,
            schema,
        )
        return self._scrubbed(tables_df.drop("total_bytes"), "table_comment")

    def scan(self, table: str) -> DataFrame:
        """Return all rows of the table, applying redaction if enabled."""
        return self._shown(table, self.database.table(table))

    def list_columns(self, table: str) -> DataFrame:
        """List each column's declared type, nullability, default and maximum length."""
        rows = [
            (name, ordinal, *metadata)
            for ordinal, (name, *metadata) in enumerate(self.database.columns(table), 1)
        ]
        return self._scrubbed(
            create_local_df(self.database.spark, rows, _COLUMNS_SCHEMA),
            "column_default",
        )

    def list_indexes(self, table: str) -> DataFrame:
        """List the table's indexes and their columns. Only relational databases have indexes."""
        return create_local_df(
            self.database.spark, self.database.indexes(table), _INDEXES_SCHEMA
        )

    def describe_table(
        self,
        table: str,
        primary_key: Sequence[str] | None = None,
        foreign_keys: Sequence[ForeignKey] | None = None,
        sample_size: int = limits.HEAD_SIZE,
    ) -> DataFrame:
        """Return one record with the table's columns, key integrity metrics and sample rows.

        Omitted keys default to those declared in the database.
        """
        name = self._full_name(table)
        primary_key = (
            self.database.primary_key(name) if primary_key is None else primary_key
        )
        foreign_keys = (
            self.database.foreign_keys(name) if foreign_keys is None else foreign_keys
        )
        foreign_keys = [
            key._replace(to_table=self._full_name(key.to_table)) for key in foreign_keys
        ]
        tables = self.database.tables(name, *[key.to_table for key in foreign_keys])
        sample_df = self._shown(name, head_sample(tables[name], sample_size))
        return describe(tables, name, sample_df, primary_key, foreign_keys)

    def describe_database(
        self,
        catalog: Catalog,
        indexes: DataFrame,
        schema: str | None = None,
        table: str | None = None,
        sample_size: int = limits.HEAD_SIZE,
    ) -> DataFrame:
        """Return one record per catalog relation, optionally filtered by ``schema`` or ``table``.

        Records hold metadata from the catalog and ``indexes``, plus statistics and sample rows if the relation
        exists in the database.
        """
        predicate = lit(True) if schema is None else col("schema_name") == schema
        if table is not None:
            name = TableName.parse(
                table, self.database.default_schema if schema is None else schema
            )
            predicate &= (col("schema_name") == name.schema) & (
                col("table_name") == name.table
            )
        return describe_relations(
            catalog,
            indexes,
            self.database,
            predicate,
            sample=lambda name, df: self._shown(name, head_sample(df, sample_size)),
            scrub=redact_text if self._redacts else lambda text: text,
        )

    def sample_rows(self, table: str, limit: int = limits.SAMPLE_LIMIT) -> DataFrame:
        """Return a uniform random sample. Redaction runs only on the sampled rows."""
        sample_size = cap_limit(limit, self.max_rows)
        return self._shown(
            table, random_sample(self.database.table(table), sample_size, self.max_rows)
        )

    def safe_select(self, sql: str) -> DataFrame:
        """Return up to ``max_rows`` rows of one read-only Spark SQL query. Redaction uses the output column names.

        The limit is applied to the plan rather than the SQL text, so a LIMIT clause or comment cannot bypass it.
        """
        query_df = self._query(sql)
        # A plain limit lets an unordered scan stop early.
        limited_df = (
            top_rows(query_df, self.max_rows)
            if _ORDER_BY.search(sql)
            else query_df.limit(self.max_rows)
        )
        return redact_if(
            limited_df, is_enabled(self.redact) and not self.redacted_views
        )

    def explain(self, sql: str) -> DataFrame:
        """Return the plan of a read-only query, one row per step, without executing it."""
        return self._scrubbed(plan_steps(self._query(sql)), "details")

    def fetch(self, df: DataFrame) -> Reply:
        """Materialize a sample or query result within the timeout. Scans stop once the row limit is reached."""
        with deadline(self.database.spark, self.timeout_ms):
            return self._fetch(df)

    def answer(self, sql: str) -> Reply:
        """Execute a statement and return its result. The timeout covers validation, planning and execution."""
        with deadline(self.database.spark, self.timeout_ms):
            return self._fetch(self.safe_select(sql))

    def attempt(self, sql: str) -> StatementOutcome:
        """Run :meth:`answer`, reporting statement failures in the outcome instead of raising them."""
        start_time = time.monotonic()
        outcome = "ok"
        reply = None
        message = None
        try:
            reply = self.answer(sql)
        except (
            UnsafeStatement,
            TimeoutError,
            NotAQuery,
            StatementFailed,
            PySparkException,
            Py4JJavaError,
        ) as error:
            outcome = {UnsafeStatement: "rejected", TimeoutError: "timeout"}.get(
                type(error), "error"
            )
            message = summarize_error(error, self._redacts)
        return StatementOutcome(
            outcome, reply, message, round(1000 * (time.monotonic() - start_time))
        )

    def answer_all(self, statements: Sequence[str]) -> DataFrame:
        """Execute a batch of statements concurrently and return one outcome row per statement."""
        results = enumerate(
            run_concurrently(self.database.spark, self.attempt, statements), 1
        )
        rows = [
            (
                request_no,
                outcome,
                reply and reply.row_count,
                reply and reply.truncated,
                message,
            )
            for request_no, (outcome, reply, message, _) in results
        ]
        return self._scrubbed(
            create_local_df(self.database.spark, rows, _OUTCOMES_SCHEMA), "message"
        )

    @property
    def _redacts(self) -> bool:
        return is_enabled(self.redact) or self.redacted_views

    def _fetch(self, df: DataFrame) -> Reply:
        try:
            local_df = materialize_head(with_json_column(df), self.max_rows)
        except (PySparkException, Py4JJavaError) as error:
            if self._redacts:
                raise StatementFailed(summarize_error(error, redacted=True)) from None
            raise
        json_rows = [row.json for row in local_df.select("json").collect()]
        return Reply(local_df.drop("json").toDF(*df.columns), json_rows, self.max_rows)

    def _full_name(self, table: str) -> str:
        return str(TableName.parse(table, self.database.default_schema))

    def _shown(self, table: str, df: DataFrame) -> DataFrame:
        json_columns = {
            self._full_name(name): columns
            for name, columns in self.json_columns.items()
        }
        return redact_if(
            df, self._redacts, json_columns.get(self._full_name(table), ())
        )

    def _scrubbed(self, df: DataFrame, column_name: str) -> DataFrame:
        return (
            df.withColumn(column_name, redact_text(col(column_name)))
            if self._redacts
            else df
        )

    def _query(self, sql: str) -> DataFrame:
        if self.strict:
            self._check_keywords(sql)
        return read_only_query(
            self.database.spark,
            sql,
            self._tables_named_in(sql),
            self.database.default_schema,
        )

    def _check_keywords(self, sql: str) -> None:
        result = classify(
            create_local_df(self.database.spark, [[sql]], "sql_text string")
        ).first()
        if result.reason:
            template = _REJECTION_MESSAGES[result.reason]
            raise UnsafeStatement(
                template.format(
                    lead=result.lead_keyword, forbidden=", ".join(result.forbidden)
                )
            )

    def _tables_named_in(self, sql: str) -> dict[TableName, DataFrame]:
        """Load only the tables that the SQL text might reference."""
        tokens = set(re.findall(r"\w+", sql.lower())) | {
            self.database.default_schema.lower()
        }
        names = [
            name
            for name in self.database.table_names()
            if {part.lower() for part in name} <= tokens
        ]
        tables = zip(names, self.database.tables(*map(str, names)).values())
        return {
            name: self._shown(str(name), df) if self.redacted_views else df
            for name, df in tables
        }
