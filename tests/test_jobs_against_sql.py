"""Check every job that has a SQL equivalent against DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    DATASET_CONFS,
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
)
from veilframe.jobs import (
    catalog,
    catalog_sql,
    delivery,
    delivery_sql,
    exposure,
    exposure_sql,
    inspection,
    inspection_sql,
    profiling,
    profiling_sql,
    redaction,
    redaction_sql,
    sampling,
    sampling_sql,
    statements,
    statements_sql,
    streams,
    streams_sql,
    user_queries,
    user_queries_sql,
)

EXPECTED_SQL = {
    inspection.list_tables: inspection_sql.TABLE_LISTING,
    inspection.scan_named_table: inspection_sql.ALL_PAYMENTS,
    user_queries.safe_select: user_queries_sql.FAILED_PAYMENTS_RESULT,
    user_queries.capped_join_aggregate: user_queries_sql.BUSIEST_CUSTOMERS_RESULT,
    user_queries.capped_window_query: user_queries_sql.LATEST_ERRORS_RESULT,
    user_queries.capped_set_query: user_queries_sql.MISMATCHED_RECEIPT_EMAILS_RESULT,
    user_queries.capped_subquery: user_queries_sql.LARGE_PAYMENTS_WITHOUT_TICKET_RESULT,
    user_queries.capped_rollup_query: user_queries_sql.ACCOUNT_SUBTOTALS_RESULT,
    user_queries.query_redacted_views: user_queries_sql.ACCOUNTS_BY_SECRETS_RESULT,
    redaction.redact_table: redaction_sql.REDACTED_CUSTOMERS,
    redaction.redact_text: redaction_sql.REDACTED_MESSAGES,
    redaction.mask_secret_columns: redaction_sql.REDACTED_ACCOUNTS,
    redaction.redact_nested: redaction_sql.REDACTED_PROFILES,
    redaction.redact_long_documents: redaction_sql.REDACTED_DOCUMENTS,
    redaction.redact_private_keys: redaction_sql.REDACTED_PRIVATE_KEYS,
    redaction.redact_jwts: redaction_sql.REDACTED_JWTS,
    redaction.redact_vendor_keys: redaction_sql.REDACTED_VENDOR_KEYS,
    redaction.redact_assigned_secrets: redaction_sql.REDACTED_SECRET_ASSIGNMENTS,
    redaction.redact_bearer_tokens: redaction_sql.REDACTED_BEARER_TOKENS,
    redaction.redact_card_numbers: redaction_sql.REDACTED_CARD_NUMBERS,
    redaction.redact_ssns: redaction_sql.REDACTED_SSNS,
    redaction.redact_emails: redaction_sql.REDACTED_EMAILS,
    redaction.redact_phones: redaction_sql.REDACTED_PHONES,
    redaction.redact_ip_addresses: redaction_sql.REDACTED_IP_ADDRESSES,
    delivery.export_redacted_json: delivery_sql.EXPORTED_PAYMENTS,
    delivery.redacted_mirror_upsert: delivery_sql.CUSTOMER_MIRROR,
    delivery.publish_statement_log: delivery_sql.STATEMENT_ARCHIVE,
    sampling.head_sample: sampling_sql.FIRST_ACCOUNTS,
    sampling.keyed_sample: sampling_sql.SAMPLED_LOG_LINES,
    sampling.sample_per_service: sampling_sql.LOG_LINES_PER_SERVICE,
    sampling.sample_with_children: sampling_sql.CUSTOMER_SUBSET,
    profiling.column_profile: profiling_sql.COLUMN_PROFILES,
    profiling.frequent_values: profiling_sql.MOST_COMMON_VALUES,
    profiling.primary_key_check: profiling_sql.PRIMARY_KEY_CHECKS,
    profiling.foreign_key_check: profiling_sql.FOREIGN_KEY_CHECKS,
    profiling.key_violations: profiling_sql.PAYMENT_KEY_VIOLATIONS,
    profiling.candidate_keys: profiling_sql.MINIMAL_KEYS,
    profiling.candidate_foreign_keys: profiling_sql.ID_CONTAINMENTS,
    catalog.describe_catalog: catalog_sql.RELATION_DESCRIPTIONS,
    catalog.secret_column_scan: catalog_sql.SECRET_COLUMNS,
    catalog.redact_catalog_text: catalog_sql.SCRUBBED_CATALOG_TEXT,
    catalog.secret_join_distance: catalog_sql.DISTANCES_TO_SECRETS,
    catalog.related_table_groups: catalog_sql.CONNECTED_COMPONENTS,
    catalog.table_copy_order: catalog_sql.COPY_LEVELS,
    exposure.exposure_by_column: exposure_sql.MARKERS_PER_COLUMN,
    exposure.exposure_by_customer: exposure_sql.EXPOSURE_PER_CUSTOMER,
    exposure.leaked_credentials: exposure_sql.KEY_FINGERPRINTS,
    exposure.leaked_key_owners: exposure_sql.OWNERS_OF_LEAKED_KEYS,
    exposure.residual_leak_audit: exposure_sql.RESIDUAL_KNOWN_VALUES,
    exposure.high_entropy_leftovers: exposure_sql.HIGH_ENTROPY_TOKENS,
    exposure.redacted_error_groups: exposure_sql.ERROR_GROUPS,
    exposure.rule_shadowing: exposure_sql.RULE_MATCH_COUNTS,
    exposure.second_pass_audit: exposure_sql.SECOND_PASS_CHANGES,
    exposure.card_checksum_audit: exposure_sql.CARD_CHECKSUMS,
    exposure.review_agreement: exposure_sql.AGREEMENT_WITH_LABELS,
    exposure.exposure_by_nested_path: exposure_sql.MARKERS_PER_PROFILE_PATH,
    statements.normalize_statements: statements_sql.NORMALIZED_STATEMENTS,
    statements.classify_statements: statements_sql.READ_ONLY_CHECKS,
    statements.rejections_by_user: statements_sql.DAILY_REJECTIONS,
    statements.forbidden_keyword_counts: statements_sql.KEYWORD_ATTEMPTS,
    statements.gate_quoting_audit: statements_sql.MISCLASSIFIED_STATEMENTS,
    statements.table_access_report: statements_sql.RELATIONS_READ,
    statements.retries_after_rejection: statements_sql.RETRIES,
    statements.slow_statement_shapes: statements_sql.SLOW_QUERY_FINGERPRINTS,
    streams.stream_redact_logs: streams_sql.DELIVERED_LOG_LINES,
    streams.stream_exposure_windows: streams_sql.HOURLY_MARKERS,
    streams.stream_statement_gate: streams_sql.ROUTED_STATEMENTS,
    streams.stream_rejection_bursts: streams_sql.REJECTION_BURSTS,
    streams.stream_mirror_upsert: delivery_sql.CUSTOMER_MIRROR,
    streams.stream_column_profile: streams_sql.DAILY_PAYMENT_PROFILE,
}


@pytest.fixture(scope="module", params=DATASET_CONFS)
def comparisons(request, spark):
    """Yield a comparison future per selected job. Jobs run concurrently because planning dominates on small tables."""
    dataset_dir = request.getfixturevalue(request.param)

    def assert_matches_sql(job):
        session = spark.newSession()
        with settings(session, DATASET_CONFS[request.param]):
            assert_same_rows(
                collect_dicts(job(session, dataset_dir)),
                run_sql(EXPECTED_SQL[job], dataset_dir),
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        c["job"]: pool.submit(assert_matches_sql, c["job"])
        for c in cases
        if c["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(comparisons, job):
    comparisons[job].result()
