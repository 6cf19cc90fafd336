"""Tests that streaming results are unaffected by arrival order, restarts and batch replays."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import model
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_dicts,
    run_sql,
    stored,
)
from veilframe.jobs import delivery_sql, streams, streams_sql
from veilframe.plans.shaping import create_local_df
from veilframe.sources.files import Files
from veilframe.streaming.batches import BatchTable, deduplicate_batch
from veilframe.streaming.logs import LOG_SCHEMA, HourlyRedactionCounts, RedactedLogTable
from veilframe.streaming.runner import read_parquet_stream
from veilframe.streaming.statements import STATEMENT_SCHEMA

CASES = {
    streams.stream_redact_logs: ("app_logs", streams_sql.DELIVERED_LOG_LINES),
    streams.stream_exposure_windows: ("app_logs", streams_sql.HOURLY_MARKERS),
    streams.stream_statement_gate: ("statement_log", streams_sql.ROUTED_STATEMENTS),
    streams.stream_rejection_bursts: ("statement_log", streams_sql.REJECTION_BURSTS),
    streams.stream_mirror_upsert: ("customer_changes", delivery_sql.CUSTOMER_MIRROR),
    streams.stream_column_profile: ("payments", streams_sql.DAILY_PAYMENT_PROFILE),
    streams.stream_tool_calls: ("tool_calls", None),
}


def expected_daily_calls(data_dir):
    call_times = defaultdict(list)
    for call in stored(data_dir, "tool_calls"):
        outcome = model.validate_call(call["tool"], call["arguments"])[0]
        tool = "unknown" if outcome == "unknown_tool" else call["tool"]
        call_times[call["called_at"].date(), tool, outcome].append(call["called_at"])
    columns = ("called_on", "tool", "outcome", "calls", "last_call")
    return [
        dict(zip(columns, (*key, len(timestamps), max(timestamps))))
        for key, timestamps in call_times.items()
    ]


def delete_last_commits(target_dir):
    """Delete each query's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in target_dir.rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_out_of_order_arrival_with_batch_replay(spark, data_dir, tmp_path, job):
    name, sql = CASES[job]
    source_dir = tmp_path / "inbox"
    target_dir = tmp_path / "target"
    (source_dir / f"{name}.parquet").mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{data_dir}/app_customers.parquet"),
        source_dir / "app_customers.parquet",
    )
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    arrival_order = random.Random(4).sample(range(len(table)), len(table))
    initial_count = (
        len(stored(source_dir, "app_customers")) if name == "customer_changes" else 0
    )
    assert job(spark, str(source_dir), str(target_dir)).count() == initial_count
    for part in range(3):
        pq.write_table(
            table.take(arrival_order[part::3]),
            source_dir / f"{name}.parquet" / f"{part}.parquet",
        )
        result_df = job(spark, str(source_dir), str(target_dir))
        if part == 1:
            delete_last_commits(target_dir)
    assert_same_rows(
        collect_dicts(result_df),
        run_sql(sql, data_dir) if sql else expected_daily_calls(data_dir),
    )


def test_daily_call_totals(spark, any_tables):
    assert_same_rows(
        collect_dicts(streams.stream_tool_calls(spark, any_tables)),
        expected_daily_calls(any_tables),
    )


def test_statement_gate_recovers_from_failure_between_writes(
    spark, data_dir, tmp_path, monkeypatch
):
    original_move = Files.move

    def fail_on_rejected_output(fs, source, target):
        if "rejected" in target:
            raise OSError("stopped")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "move", fail_on_rejected_output)
        streams.stream_statement_gate(spark, data_dir, str(tmp_path))
    assert (tmp_path / "accepted").exists() and not (tmp_path / "rejected").exists()
    resumed_df = streams.stream_statement_gate(spark, data_dir, str(tmp_path))
    assert_same_rows(
        collect_dicts(resumed_df), run_sql(streams_sql.ROUTED_STATEMENTS, data_dir)
    )


def test_late_rejection_merges_adjacent_bursts(spark, tmp_path):
    start = datetime(2025, 3, 1)

    def ingest_rejections(*offsets_sec):
        rows = [
            (int(offset), 1, "ada", start + timedelta(seconds=offset), "DROP", 1)
            for offset in offsets_sec
        ]
        create_local_df(spark, rows, STATEMENT_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/statement_log.parquet"
        )
        bursts = streams.stream_rejection_bursts(
            spark, str(tmp_path), f"{tmp_path}/target"
        ).collect()
        return [
            ((row.last_at - row.first_at).seconds, row.rejections) for row in bursts
        ]

    assert ingest_rejections(0, 300, 900, 1200, 1500.000001) == []
    assert ingest_rejections(600, 300) == [(1200, 5)]


def test_running_stream_persists_no_raw_text_and_preserves_session_conf(
    spark, odd_dir, tmp_path
):
    original_conf = spark.conf.getAll
    log_table = RedactedLogTable(spark, str(tmp_path))
    query = log_table.follow(
        read_parquet_stream(
            spark, f"{odd_dir}/app_logs.parquet", LOG_SCHEMA, files_per_batch=1
        ),
        "1 second",
    )
    query.processAllAvailable()
    query.stop()
    assert_same_rows(
        collect_dicts(log_table.read()),
        run_sql(streams_sql.DELIVERED_LOG_LINES, odd_dir),
    )
    checkpoint_entries = {
        path.name for path in (tmp_path / "_progress" / "lines").glob("[!.]*")
    }
    assert checkpoint_entries == {"commits", "metadata", "offsets", "sources"}
    assert spark.conf.getAll == original_conf


def test_partial_deduplication_runs_before_shuffle(spark, tmp_path):
    rows = [(i if i % 3 else -1, None, None, None, None, "text") for i in range(30_000)]
    create_local_df(spark, rows, LOG_SCHEMA).write.parquet(f"{tmp_path}/inbox")
    log_table = RedactedLogTable(spark, f"{tmp_path}/target")
    query = log_table.follow(
        read_parquet_stream(spark, f"{tmp_path}/inbox", LOG_SCHEMA)
    )
    query.awaitTermination()
    assert log_table.read().count() == 20_001
    sink_table = BatchTable(spark, f"{tmp_path}/target/lines", LOG_SCHEMA)
    plan = physical_plan(
        deduplicate_batch(
            spark.read.parquet(f"{tmp_path}/inbox"), "log_id", [sink_table]
        )
    )
    assert (
        re.search(r"Exchange hashpartitioning\(log_id.*\n.*partial_first", plan)
        and "Arrow" not in plan
    )
    assert (
        "GreaterThanOrEqual(log_id,-1)" in plan
        and "ReadSchema: struct<log_id:bigint>" in plan
    )


@pytest.mark.parametrize(
    "job", [streams.stream_exposure_windows, streams.stream_statement_gate]
)
def test_backlog_is_processed_in_multiple_micro_batches(spark, odd_dir, tmp_path, job):
    result_df = job(spark, odd_dir, str(tmp_path), files_per_batch=1)
    assert_same_rows(collect_dicts(result_df), run_sql(CASES[job][1], odd_dir))
    assert len(list(tmp_path.glob("**/commits/[0-9]"))) == 3


def test_deduplication_lookback_limits_ids_read_without_dropping_late_rows(
    spark, tmp_path
):
    hourly_counts = HourlyRedactionCounts(spark, f"{tmp_path}/target")
    for year in (2025, 2010, 1995):
        # The email address is synthetic.
        log_row = (year, datetime(year, 3, 1), "mail", "INFO", 1, "to ada@example.org")
        create_local_df(spark, [log_row, log_row], LOG_SCHEMA).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")
        stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", LOG_SCHEMA)
        hourly_counts.follow(
            stream_df, repeats_within="1 millisecond"
        ).awaitTermination()
    actual = sorted(
        (row.hour_start.year, row.log_lines) for row in hourly_counts.read().collect()
    )
    assert actual == [(1995, 1), (2010, 1), (2025, 1)]
    seen_ids = BatchTable(spark, f"{tmp_path}/target/hours_facts", "log_id bigint")
    assert [
        seen_ids.read(lookback).count() for lookback in ("1 millisecond", "1 day")
    ] == [0, 3]
