"""DuckDB reference queries for the statement audit jobs."""

from veilframe.jobs.rules_sql import (
    WORD_CHARS,
    classify_statements_sql,
    normalized,
    is_secret_name_sql,
)

CLASSIFIED_STATEMENTS = classify_statements_sql(
    "(SELECT DISTINCT * FROM statement_log)"
)

NORMALIZED_STATEMENTS = (
    f"SELECT statement_id, {normalized('sql_text')} AS normalized FROM statement_log"
)

READ_ONLY_CHECKS = f"""
SELECT statement_id, reason IS NULL AS is_read_only, reason, lead_keyword, forbidden FROM {classify_statements_sql("statement_log")}
"""

DAILY_REJECTIONS = f"""
SELECT db_user, issued_at::DATE AS issued_on, count(*) AS statements, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (reason IS NULL) AS read_only,
    count(*) FILTER (reason = 'empty') AS "empty",
    count(*) FILTER (reason = 'multiple_statements') AS multiple_statements,
    count(*) FILTER (reason = 'bad_lead') AS bad_lead,
    count(*) FILTER (reason = 'forbidden_keyword') AS forbidden_keyword,
    count(reason) / count(*) AS rejected_share
FROM {CLASSIFIED_STATEMENTS} GROUP BY db_user, issued_on
"""

KEYWORD_ATTEMPTS = f"""
SELECT keyword, count(*) AS statements, count(*) FILTER (keyword = lead_keyword) AS as_lead,
    count(*) FILTER (reason = 'forbidden_keyword') AS inside_reads, count(DISTINCT db_user) AS users,
    max(issued_at) AS last_seen
FROM (SELECT *, unnest(forbidden) AS keyword FROM {CLASSIFIED_STATEMENTS}) GROUP BY keyword
"""

_QUOTE_MASKED_STATEMENTS = rf"""(
    SELECT statement_id, session_id, db_user, issued_at, reason AS plain_reason, array_to_string([
        CASE WHEN length(piece) = 1 THEN piece WHEN piece[1] IN ('''', '"') THEN ' ? ' ELSE ' ' END
        FOR piece IN regexp_extract_all(sql_text, '(?s)''[^'']*''|"[^"]*"|/\*.*?\*/|--[^\n]*|.')
    ], '') AS unquoted
    FROM {CLASSIFIED_STATEMENTS}
)"""

MISCLASSIFIED_STATEMENTS = f"""
SELECT statement_id, if(reason IS NULL, 'wrongly_refused', 'wrongly_accepted') AS finding, plain_reason,
    reason AS quoted_reason
FROM {classify_statements_sql(_QUOTE_MASKED_STATEMENTS, "unquoted")}
WHERE (reason IS NULL) <> (plain_reason IS NULL)
"""

RELATIONS_READ = f"""
WITH named AS (
    SELECT *, unnest(regexp_extract_all(
        replace(normalized, ' ', '  '), '(?:^|[^{WORD_CHARS}])(?i:from|join)  ([{WORD_CHARS}.]+)', 1
    )) AS name
    FROM {CLASSIFIED_STATEMENTS} WHERE reason IS NULL
), reads AS (
    SELECT if(contains(name, '.'), split_part(name, '.', 1), 'public') AS schema_name,
        substr(name, strpos(name, '.') + 1) AS table_name, count(DISTINCT statement_id) AS statements,
        count(DISTINCT db_user) AS users, max(issued_at) AS last_read
    FROM named GROUP BY 1, 2
)
SELECT reads.*, table_id, CASE WHEN table_id IS NOT NULL THEN (
    SELECT count(*) FROM catalog_columns
    WHERE catalog_columns.table_id = catalog_tables.table_id AND {is_secret_name_sql("column_name")}
) END AS secret_columns
FROM reads LEFT JOIN catalog_tables USING (schema_name, table_name)
"""

RETRIES = f"""
WITH placed AS (
    SELECT statement_id, session_id, issued_at, reason,
        row_number() OVER (PARTITION BY session_id ORDER BY issued_at, statement_id) AS place
    FROM {CLASSIFIED_STATEMENTS}
)
SELECT refused.statement_id, refused.session_id, refused.reason, accepted.statement_id AS next_accepted_id,
    accepted.place - refused.place - 1 AS refused_between,
    (epoch_us(accepted.issued_at) - epoch_us(refused.issued_at)) // 1000 AS wait_ms
FROM (FROM placed WHERE reason IS NOT NULL) AS refused
ASOF LEFT JOIN (FROM placed WHERE reason IS NULL) AS accepted
    ON refused.session_id = accepted.session_id AND refused.place < accepted.place
"""

SLOW_QUERY_FINGERPRINTS = f"""
SELECT shape, count(*) AS statements, count(*) FILTER (duration_ms > 5000) AS over_timeout,
    sum(duration_ms)::BIGINT AS total_ms, max(duration_ms) AS max_ms
FROM (
    SELECT duration_ms, array_to_string([
        if(regexp_full_match(piece, '[0-9]+'), '?', piece)
        FOR piece IN regexp_extract_all(regexp_replace(normalized, '''[^'']*''', '?', 'g'), '[{WORD_CHARS}]+|[^{WORD_CHARS}]+')
    ], '') AS shape
    FROM {CLASSIFIED_STATEMENTS} WHERE reason IS NULL
)
GROUP BY shape HAVING over_timeout > 0
"""
