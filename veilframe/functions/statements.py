"""Column functions for lexical analysis of SQL statements. The statements are never executed."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    trim,
    when,
)

from veilframe.functions import bypasses as bypass_walk
from veilframe.functions.bypasses import find_bypasses
from veilframe.functions.patterns import NO_WORD_AFTER, SPACE, word_start
from veilframe.functions.rules import SECRET_NAME_REGEX, SECRET_NAME_PATTERN

cloudpickle.register_pickle_by_value(bypass_walk)

# Keywords that may start a read-only statement.
READ_ONLY_LEAD_KEYWORDS = ("SELECT", "WITH", "EXPLAIN", "SHOW", "TABLE", "VALUES")

# Keywords that write data, change the schema or alter the session.
FORBIDDEN_KEYWORDS = tuple("""
    ALTER ANALYZE BEGIN CALL CLUSTER COMMENT COMMIT COPY CREATE DEALLOCATE DELETE DISCARD DO DROP EXECUTE GRANT INSERT
    LISTEN LOCK MERGE NOTIFY PREPARE REFRESH REINDEX RELEASE RENAME REPLACE RESET REVOKE ROLLBACK SAVEPOINT SET START
    TRUNCATE UNLISTEN UPDATE VACUUM
    """.split())

_BLOCK_COMMENT = r"/\*.*?\*/"
_LINE_COMMENT = r"--[^\n]*+"
_QUOTED = "'[^']*+'|\"[^\"]*+\""


def normalize_sql(sql: Column) -> Column:
    """Replace block comments, then line comments, with spaces; collapse whitespace and trim. Not quote-aware."""
    # The first unterminated /* captures the rest of the input, which avoids rescanning for */ at each later one.
    without_blocks = regexp_replace(sql, rf"(?s){_BLOCK_COMMENT}|(/\*.*+)", "$1 ")
    has_comments = sql.contains("/*") | sql.contains("--")
    without_comments = when(
        has_comments, regexp_replace(without_blocks, _LINE_COMMENT, " ")
    ).otherwise(sql)
    return trim(regexp_replace(without_comments, f"{SPACE}(?:{SPACE}++|(?<! ))", " "))


def hide_quoted(sql: Column) -> Column:
    """Replace quoted text with `` ? `` and comments outside quotes with a space, scanning left to right."""
    # Any /* after the last */ is unterminated. Replacing those keeps the scan linear.
    tail = substring_index(sql, "*/", -1)
    sanitized = concat(
        left(sql, length(sql) - length(tail)), replace(tail, lit("/*"), lit("/?"))
    )
    without_comments = regexp_replace(
        sanitized, f"(?s)({_QUOTED})|{_BLOCK_COMMENT}|{_LINE_COMMENT}", "$1 "
    )
    return regexp_replace(without_comments, _QUOTED, " ? ")


def lead_keyword(upper_sql: Column) -> Column:
    """Return the first word of normalized, uppercase SQL, or null if it contains only semicolons and spaces."""
    return regexp_substr(upper_sql, lit("[^; ]++"))


def has_multiple_statements(normalized_sql: Column) -> Column:
    """Return whether a semicolon separates two non-empty statements."""
    return normalized_sql.rlike("^[; ]*+[^;]++;[; ]*+[^; ]")


def find_forbidden_keywords(upper_sql: Column) -> Column:
    """Return the sorted, distinct forbidden keywords that appear as whole words in uppercase SQL."""
    words = split(upper_sql, r"[^\p{L}\p{N}_]++")
    return array_intersect(split(lit(" ".join(sorted(FORBIDDEN_KEYWORDS))), " "), words)


def fingerprint_statement(normalized_sql: Column) -> Column:
    """Fingerprint a statement by replacing string and integer literals with ``?``."""
    without_strings = regexp_replace(normalized_sql, "'[^']*+'", "?")
    return regexp_replace(
        without_strings, f"{word_start('[0-9]')}[0-9]*+{NO_WORD_AFTER}", "?"
    )


def extract_relation_names(normalized_sql: Column) -> Column:
    """Extract the names that directly follow FROM or JOIN."""
    return regexp_extract_all(
        normalized_sql, lit(word_start("(?i:from|join) ") + r"([\p{L}\p{N}_.]++)"), 1
    )


def detect_bypasses(sql: Column) -> Column:
    """Return a sorted array of the ways a statement bypasses masking, read-only access or a row limit."""

    def scan_statements(statements: pa.Array) -> pa.Array:
        results = [
            find_bypasses(text, SECRET_NAME_REGEX) if text else []
            for text in statements.to_pylist()
        ]
        return pa.array(results, pa.list_(pa.string()))

    return arrow_udf(scan_statements, "array<string>")(
        when(sql.rlike(rf"\)|(?i:into)|{SECRET_NAME_PATTERN}"), sql)
    )
