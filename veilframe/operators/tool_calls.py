"""Batch validation of logged inspection tool calls. The calls are never executed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, when

from veilframe import limits
from veilframe.functions.json_documents import extract_json_members
from veilframe.functions.names import is_valid_table_name, split_table_name
from veilframe.operators.statement_audit import classify

TABLE_TOOLS = ("describe_schema", "sample_rows")
SQL_TOOLS = ("safe_select", "explain")
TOOLS = ("list_tables", *TABLE_TOOLS, *SQL_TOOLS)


def validate_calls(calls: DataFrame, max_rows: int = limits.MAX_ROWS) -> DataFrame:
    """Replace each call's JSON ``arguments`` with its ``outcome``, ``reason``, target table and ``row_limit``.

    The outcome is the first match among ``unknown_tool``, ``bad_arguments``, ``invalid_identifier`` and
    ``rejected``, otherwise ``accepted``. Malformed requests are reported through the outcome and never raise.
    """
    tool, members = col("tool"), col("_members")
    table = members[0]
    sql = members[1]
    limit = members[2]
    is_table_tool = tool.isin(*TABLE_TOOLS)
    is_sql_tool = tool.isin(*SQL_TOOLS)
    is_sample_tool = tool == "sample_rows"
    parsed = calls.withColumn(
        "_members",
        extract_json_members(col("arguments"), [["table"], ["sql"], ["limit"]]),
    )
    classified = classify(parsed, when(is_sql_tool, sql["text"]))

    is_valid_limit = (limit["json_type"] == "number") & limit["text"].rlike(
        r"\A[0-9]+\z"
    )
    has_bad_arguments = (
        members.isNull()
        | (is_table_tool & ~table["json_type"].eqNullSafe("string"))
        | (is_sql_tool & ~sql["json_type"].eqNullSafe("string"))
        | (is_sample_tool & limit.isNotNull() & ~is_valid_limit)
    )
    outcome = (
        when(tool.isNull() | ~tool.isin(*TOOLS), "unknown_tool")
        .when(has_bad_arguments, "bad_arguments")
        .when(is_table_tool & ~is_valid_table_name(table["text"]), "invalid_identifier")
        .when(is_sql_tool & ~col("is_read_only"), "rejected")
        .otherwise("accepted")
    )
    is_accepted = col("outcome") == "accepted"
    target_table = when(is_accepted & is_table_tool, split_table_name(table["text"]))
    # A limit that overflows an int casts to null. least() skips nulls, so max_rows applies.
    requested_limit = when(limit.isNull(), limits.SAMPLE_LIMIT).otherwise(
        limit["text"].try_cast("int")
    )
    return classified.withColumn("outcome", outcome).select(
        *[name for name in calls.columns if name != "arguments"],
        "outcome",
        when(col("outcome") == "rejected", col("reason")).alias("reason"),
        target_table["schema_name"].alias("schema_name"),
        target_table["table_name"].alias("table_name"),
        when(is_accepted & is_sample_tool, least(requested_limit, lit(max_rows))).alias(
            "row_limit"
        ),
    )
