"""DuckDB reference queries for the exposure jobs."""

from veilframe.jobs.redaction_sql import REDACTED_PROFILES
from veilframe.jobs.rules_sql import (
    SQL_RULES,
    KINDS,
    VENDOR_RULES,
    markers,
    redacted,
    rules_of,
)
from veilframe.jobs.tables_sql import TEXT_COLUMNS, redacted_cells, union

_DISTINCT_LOGS = "(SELECT DISTINCT * FROM app_logs)"
_CUSTOMER_FIELDS = TEXT_COLUMNS["app_customers"]

MARKERS_PER_COLUMN = f"""
WITH cells AS (
    SELECT table_name, column_name, {markers("value")} AS kinds, row_number() OVER () AS cell,
        count(raw) OVER (PARTITION BY table_name, column_name) AS filled
    FROM {redacted_cells("app_customers", "accounts", "payments", "support_tickets", "app_logs")}
)
SELECT table_name, column_name, kind, count(*) AS markers, count(DISTINCT cell) AS marked_rows,
    count(DISTINCT cell) / max(filled) AS marked_share
FROM (SELECT table_name, column_name, cell, filled, unnest(kinds) AS kind FROM cells)
GROUP BY table_name, column_name, kind
"""

_CONTACT_FIELDS = (
    "email",
    "phone",
    "api_key",
    "address.street",
    "address.city",
    "address.door_secret",
)
_PROFILE_TEXT_EXPRS = {
    **{f"contact.{field}": f"contact.{field}" for field in _CONTACT_FIELDS},
    **{f"{name}[]": f"unnest({name})" for name in ("notes", "backup_tokens")},
    **{
        f"devices[].{field}": f"unnest(devices).{field}"
        for field in ("label", "ip", "push_token")
    },
    "attrs{}": "unnest(attrs).value",
}

MARKERS_PER_PROFILE_PATH = f"""
WITH clean AS MATERIALIZED ({REDACTED_PROFILES}), cells AS (
    SELECT path, {markers("text")} AS kinds, row_number() OVER () AS cell,
        count(text) OVER (PARTITION BY path) AS filled
    FROM ({union(f"SELECT '{path}' AS path, {expr} AS text FROM clean" for path, expr in _PROFILE_TEXT_EXPRS.items())})
)
SELECT 'profiles' AS table_name, path, kind, count(*) AS markers, count(DISTINCT cell) AS marked_values,
    count(DISTINCT cell) / max(filled) AS marked_share
FROM (SELECT path, cell, filled, unnest(kinds) AS kind FROM cells)
GROUP BY path, kind
"""

EXPOSURE_PER_CUSTOMER = f"""
WITH found AS (
    SELECT customer_id, log_id, ticket_id, payment_id, unnest({markers(redacted("raw"))}) AS kind
    FROM (
        SELECT customer_id, log_id, message AS raw FROM app_logs
        UNION ALL BY NAME SELECT customer_id, ticket_id, body AS raw FROM support_tickets
        UNION ALL BY NAME SELECT customer_id, payment_id, memo AS raw FROM payments
    )
)
SELECT id AS customer_id, count(DISTINCT log_id) AS log_lines, count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT payment_id) AS payment_memos, list_sort(list_distinct(list(kind))) AS kinds
FROM app_customers LEFT JOIN found ON id = found.customer_id GROUP BY id
"""

_FOUND_KEYS = union(
    f"SELECT source, seen_at, '{rule.kind}' AS kind, "
    f"unnest({rule.found(redacted('raw', VENDOR_RULES[:index]))}) AS key FROM texts"
    for index, rule in enumerate(VENDOR_RULES)
)

KEY_FINGERPRINTS = f"""
WITH texts AS (
    SELECT 'app_logs' AS source, log_id, logged_at AS seen_at, message AS raw FROM app_logs
    UNION SELECT 'support_tickets', ticket_id, opened_at, body FROM support_tickets
    UNION SELECT 'statement_log', statement_id, issued_at, sql_text FROM statement_log
)
SELECT sha256(key) AS fingerprint, kind, count(*) AS occurrences, list_sort(list(DISTINCT source)) AS sources,
    min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM ({_FOUND_KEYS}) GROUP BY key, kind
"""

OWNERS_OF_LEAKED_KEYS = f"""
SELECT id AS customer_id, count(DISTINCT log_id) AS log_lines,
    count(DISTINCT log_id) FILTER (found.customer_id IS DISTINCT FROM id) AS other_lines,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (SELECT *, unnest({rules_of("stripe_key")[0].found("message")}) AS key FROM app_logs) AS found
JOIN app_customers ON key = stripe_key
GROUP BY id
"""

RESIDUAL_KNOWN_VALUES = f"""
WITH known AS (
    SELECT id, unnest({_CUSTOMER_FIELDS}) AS field, trim(unnest([{", ".join(_CUSTOMER_FIELDS)}]), ' ') AS value FROM app_customers
), exposed AS (
    SELECT id, field, contains({redacted("message")}, value) AS remains
    FROM {_DISTINCT_LOGS} JOIN known ON customer_id = id
    WHERE length(value) >= 6 AND contains(message, value)
)
SELECT field, count(id) AS lines_before, count(id) FILTER (remains) AS lines_after,
    count(DISTINCT id) FILTER (remains) AS customers_after, lines_after / nullif(lines_before, 0) AS miss_rate
FROM (SELECT unnest({_CUSTOMER_FIELDS}) AS field) LEFT JOIN exposed USING (field) GROUP BY field
"""

HIGH_ENTROPY_TOKENS = rf"""
WITH split AS (
    SELECT log_id, regexp_extract_all({redacted("message")}, '[\w+/-]+|[^\w+/-]+') AS pieces FROM {_DISTINCT_LOGS}
), runs AS (
    SELECT log_id, piece, sum(length(piece)) OVER (PARTITION BY log_id ORDER BY place) - length(piece) + 1 AS start_pos
    FROM (SELECT log_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split)
    QUALIFY regexp_full_match(piece, '[\w+/-]{{32,}}')
), shares AS (
    SELECT log_id, start_pos, run_length, count(*) / run_length AS share
    FROM (SELECT log_id, start_pos, length(piece) AS run_length, unnest(string_split(piece, '')) AS letter FROM runs)
    GROUP BY log_id, start_pos, run_length, letter
)
SELECT log_id, start_pos::INT AS start_pos, run_length::INT AS run_length, -sum(share * log2(share)) AS entropy
FROM shares GROUP BY log_id, start_pos, run_length HAVING -sum(share * log2(share)) > 4.3
"""

ERROR_GROUPS = f"""
SELECT clean AS message, count(*) AS log_lines, count(DISTINCT customer_id) AS customers,
    count(DISTINCT service) AS services, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (SELECT *, {redacted("message")} AS clean FROM {_DISTINCT_LOGS} WHERE upper(severity) = 'ERROR' AND message IS NOT NULL)
GROUP BY clean
"""

_RULE_STAGE_CTES = "".join(
    f", after{rule_no} AS MATERIALIZED (SELECT raw, {rule.applied('text')} AS text FROM after{rule_no - 1})"
    for rule_no, rule in enumerate(SQL_RULES[:-1], 1)
)

RULE_MATCH_COUNTS = (
    f"WITH after0 AS (SELECT message AS raw, message AS text FROM app_logs){_RULE_STAGE_CTES}\n"
    + union(
        f"SELECT {rule_no} AS rule_no, '{rule.kind}' AS kind, coalesce(sum(alone), 0)::BIGINT AS matches_alone, "
        "coalesce(sum(chained), 0)::BIGINT AS matches_in_chain, count(*) FILTER (chained > 0) AS lines_in_chain "
        f"FROM (SELECT {rule.counted('raw')} AS alone, {rule.counted('text')} AS chained FROM after{rule_no - 1})"
        for rule_no, rule in enumerate(SQL_RULES, 1)
    )
)

SECOND_PASS_CHANGES = f"""
WITH once AS MATERIALIZED (SELECT log_id, {redacted("message")} AS first_pass FROM {_DISTINCT_LOGS})
SELECT log_id, first_pass, {redacted("first_pass")} AS second_pass FROM once WHERE second_pass <> first_pass
"""

# A digit's value is its code point modulo 16. This assumes zero is at a multiple of 16, as in the Unicode scripts tested.
CARD_CHECKSUMS = rf"""
WITH cards AS (
    SELECT service, [unicode(digit) % 16 FOR digit IN list_reverse(regexp_extract_all(card, '\p{{Nd}}'))] AS digits
    FROM (SELECT service, unnest({rules_of("credit_card")[0].found("message")}) AS card FROM {_DISTINCT_LOGS})
), sums AS (
    SELECT service,
        list_sum(list_transform(
            digits, lambda digit, place: if(place % 2 = 1, digit, 2 * digit % 10 + digit // 5)
        )) AS total
    FROM cards
)
SELECT service, count(*) AS matches, count(*) FILTER (total % 10 = 0) AS valid_matches,
    count(*) FILTER (total % 10 <> 0) / count(*) AS invalid_share
FROM sums GROUP BY service
"""

AGREEMENT_WITH_LABELS = f"""
WITH labelled AS (
    SELECT review_label, list_concat({markers(redacted("subject"))}, {markers(redacted("body"))}) AS kinds
    FROM support_tickets WHERE review_label IN (0, 1)
), flags AS (
    SELECT review_label, unnest(list_append(list_distinct(kinds), 'any')) AS kind FROM labelled WHERE len(kinds) > 0
), hits AS (
    SELECT kind, count(*) FILTER (review_label = 1) AS true_hits, count(*) FILTER (review_label = 0) AS false_hits,
        (SELECT count(*) FROM labelled WHERE review_label = 1) AS positives
    FROM (SELECT unnest({[*KINDS, "any"]}) AS kind) LEFT JOIN flags USING (kind) GROUP BY kind
)
SELECT kind, true_hits, false_hits, positives - true_hits AS misses,
    true_hits / nullif(true_hits + false_hits, 0) AS hit_precision, true_hits / nullif(positives, 0) AS hit_recall
FROM hits
"""
