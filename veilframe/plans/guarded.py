"""Build a read-only query plan from user SQL, restricted to an allowlist of tables.

Spark executes commands eagerly, so user SQL is always wrapped in a subquery, where a command is a syntax error. The
query is first analyzed in an isolated session containing only empty stubs of the allowed tables. It is bound to the
real tables only after it passes validation.
"""

import re
from collections import Counter
from collections.abc import Mapping
from contextlib import suppress
from itertools import accumulate

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from veilframe.functions.names import DEFAULT_SCHEMA, TableName
from veilframe.functions.quoting import sql_name
from veilframe.functions.statements import FORBIDDEN_KEYWORDS


class UnsafeStatement(ValueError):
    """Raised when a statement is not a single read-only query over the allowed tables."""


class NotAQuery(ValueError):
    """Raised when the SQL text does not parse as a single query."""


# Plan nodes that would let a query bypass the table allowlist.
_UNSAFE_PLAN_NODES = {
    "ScriptTransformation": "runs a program",
    "CallMethodViaReflection": "calls a Java method",
    "TryReflect": "calls a Java method",
    "LogicalRelation": "reads a table that is not on offer",
    "HiveTableRelation": "reads a table that is not on offer",
    "DataSourceV2Relation": "reads a table that is not on offer",
    "StreamingRelation": "reads a table that is not on offer",
    "StreamingRelationV2": "reads a table that is not on offer",
}

# Settings that affect SQL parsing and analysis. They must match between the validation session and the real one.
_DIALECT_SETTINGS = (
    "spark.sql.ansi.enabled",
    "spark.sql.ansi.doubleQuotedIdentifiers",
    "spark.sql.ansi.enforceReservedKeywords",
    "spark.sql.caseSensitive",
    "spark.sql.parser.escapedStringLiterals",
)

# An unterminated quote matches to the end of the input, so no text is scanned twice.
_QUOTED = r"""(?<!\w)[rR](?:'[^']*+'?|"[^"]*+"?)|'(?:[^'\\]|\\.)*+'?|"(?:[^"\\]|\\.)*+"?|`[^`]*+`?"""
_QUOTE_OR_COMMENT = re.compile(
    rf"({_QUOTED})|--(?:\\\n|[^\r\n])*+|(/\*)(?!\+)", re.DOTALL
)
_COMMENT_DELIMITER = re.compile(r"(/\*)(?!\+)|\*/")
_QUALIFIED_NAME = re.compile(
    rf"(?<![\w.])(\w++|`\w++`)\s*+\.\s*+(\w++|`\w++`)|{_QUOTED}", re.DOTALL
)
_QUOTE_OR_DELIMITER = re.compile(rf"{_QUOTED}|([();])", re.DOTALL)


def read_only_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[TableName, DataFrame],
    default_schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Validate a single query over ``tables`` and return it as a lazily evaluated DataFrame.

    Raises :class:`NotAQuery`, :class:`UnsafeStatement`, or Spark's own error for an unknown table or column.
    """
    text, views = _rewrite_qualified_names(
        _require_single_statement(_sanitize_sql(sql)), tables, default_schema
    )
    query = f"SELECT * FROM (\n{text}\n) AS answer"
    _validate_query(spark, text, query, views)
    if not views:
        return spark.sql(query)
    ctes = ", ".join(
        f"{sql_name(name)} AS (TABLE {{view{index}}})"
        for index, name in enumerate(views)
    )
    view_args = {f"view{index}": view for index, view in enumerate(views.values())}
    return spark.sql(
        f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}"), **view_args
    )


def _sanitize_sql(sql: str) -> str:
    """Strip comments, following Spark's nesting rules, and prevent variable substitution.

    A literal containing ``${`` is split between the two characters. Spark concatenates the adjacent literals again.
    """
    parts, pos = [], 0
    while match := _QUOTE_OR_COMMENT.search(sql, pos):
        replacement = match[1] or " "
        if opening_quote := re.match(r"[rR]?(['\"])", replacement):
            replacement = replacement.replace(
                "${", f"${opening_quote[1]} {opening_quote[0]}{{"
            )
        parts += (sql[pos : match.start()], replacement)
        pos, depth = match.end(), 1 if match[2] else 0
        while depth:
            if not (delimiter := _COMMENT_DELIMITER.search(sql, pos)):
                raise NotAQuery("The statement has a comment that is not closed")
            pos = delimiter.end()
            depth = depth + (1 if delimiter[1] else -1)
    text = "".join(parts) + sql[pos:]
    if "${" in text:
        raise UnsafeStatement(
            "The statement would substitute a setting or an environment variable"
        )
    return text


def _require_single_statement(text: str) -> str:
    """Strip trailing semicolons and check that the text is a single statement that can be wrapped in parentheses."""
    text = text.rstrip("; \t\r\n\f\v")
    delimiters = "".join(_QUOTE_OR_DELIMITER.findall(text))
    lead_keyword = re.match(r"\s*+(\w*)", text)[1].upper()
    if not text.strip():
        raise UnsafeStatement("The statement is empty")
    if ";" in delimiters:
        raise UnsafeStatement("Only one statement may be sent at a time")
    if lead_keyword in FORBIDDEN_KEYWORDS:
        raise UnsafeStatement(f"A read-only statement cannot start with {lead_keyword}")
    if -1 in accumulate(1 if delimiter == "(" else -1 for delimiter in delimiters):
        raise NotAQuery("The statement closes a parenthesis that it has not opened")
    return text


def _rewrite_qualified_names(
    text: str, tables: Mapping[TableName, DataFrame], default_schema: str
) -> tuple[str, dict[str, DataFrame]]:
    """Rewrite ``schema.table`` as a one-part view name: the table name, or the quoted full name if ambiguous."""
    name_counts = Counter(name.table.lower() for name in tables)

    def get_view_name(name: TableName) -> str:
        shadowed = re.search(
            rf"(?:\bwith|\brecursive|,)\s*+`?{re.escape(name.table)}\b(?!\.)",
            text,
            re.IGNORECASE,
        )
        return (
            str(name) if shadowed or name_counts[name.table.lower()] > 1 else name.table
        )

    views = {
        name.table: table
        for name, table in tables.items()
        if name.schema == default_schema
    }
    name_lookup = {str(name).lower(): name for name in tables}

    def rewrite_reference(match: re.Match) -> str:
        name = name_lookup.get(".".join(match.groups("")).replace("`", "").lower())
        if name is None:
            return match[0]
        views[get_view_name(name)] = tables[name]
        return sql_name(get_view_name(name))

    return _QUALIFIED_NAME.sub(rewrite_reference, text), views


def _validate_query(
    spark: SparkSession, text: str, query: str, tables: Mapping[str, DataFrame]
) -> None:
    validation_session = spark.newSession()
    validation_session.conf.set("spark.sql.runSQLOnFiles", "false")
    for setting in _DIALECT_SETTINGS:
        validation_session.conf.set(setting, spark.conf.get(setting))
    for name, table in tables.items():
        validation_session.createDataFrame([], table.schema).createOrReplaceTempView(
            sql_name(name)
        )
    try:
        plan_json = (
            validation_session.sql(query)._jdf.queryExecution().analyzed().toJSON()
        )
    except ParseException as error:
        # Parsing alone executes nothing and distinguishes an attempted write from a syntax error.
        with suppress(ParseException):
            validation_session._jsparkSession.sessionState().sqlParser().parsePlan(text)
            raise UnsafeStatement("The statement is a command, not a query") from error
        raise NotAQuery(str(error).strip().splitlines()[0]) from error
    for node in re.findall(r'"class":"[\w.]*\.(\w+)"', plan_json):
        if node in _UNSAFE_PLAN_NODES:
            raise UnsafeStatement(f"The statement {_UNSAFE_PLAN_NODES[node]}")
