"""Tests for output contents, idempotency and failure recovery. All email addresses are synthetic."""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, raise_error
from pyspark.sql.types import StructType

from tests import model
from tests.support import assert_same_rows, collect_dicts, run_sql, stored, values
from veilframe import ParquetFolder
from veilframe.jobs import delivery, delivery_sql, redaction_sql, sampling
from veilframe.operators import publishing
from veilframe.operators.ingest import PayloadStore
from veilframe.operators.mirror import RedactedMirror
from veilframe.operators.statement_archive import StatementArchive
from veilframe.plans.shaping import create_local_df
from veilframe.sources.json_lines import to_json_rows, read_json_lines, write_json_lines
from veilframe.sources.versions import MergeOnReadTable, VersionedDirectory


def failing(df):
    """Return a DataFrame that raises on evaluation to simulate a source read failure."""
    return df.filter(
        raise_error(
            concat(lit("lost the source at "), col(df.columns[0]).cast("string"))
        ).isNull()
    )


def read_parquet_as_text(folder):
    return "".join(
        str(pq.read_table(path).to_pylist())
        for path in Path(folder).rglob("part-*.parquet")
    )


def test_json_serialization_by_data_type(spark):
    df = spark.sql(
        """SELECT CAST(-19 AS DECIMAL(12, 2)) AS amount, CAST(0 AS DECIMAL(20, 10)) AS tiny, NULL AS nothing,
            TIMESTAMP_NTZ '2025-03-09 02:30:00' AS whole, array(TIMESTAMP_NTZ '2025-03-09 02:30:00.12') AS split,
            TIMESTAMP '2025-03-09 02:30:00Z' AS zoned, map('on', DATE '2025-03-09') AS days,
            named_struct('raw', X'00FF', 'gone', CAST(NULL AS INT)) AS nested, 'é\\n"' AS note"""
    )
    assert list(json.loads(to_json_rows(df).first()[0]).items()) == [
        ("amount", "-19.00"),
        ("tiny", "0.0000000000"),
        ("nothing", None),
        ("whole", "2025-03-09 02:30:00"),
        ("split", ["2025-03-09 02:30:00.120000"]),
        ("zoned", "2025-03-09 02:30:00+00:00"),
        ("days", {"on": "2025-03-09"}),
        ("nested", {"raw": "00FF", "gone": None}),
        ("note", 'é\n"'),
    ]


def test_export_is_replaced_only_on_successful_write(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    schema = spark.range(0).schema
    write_json_lines(spark.range(5), str(tmp_path))
    write_json_lines(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="lost the source"):
        write_json_lines(failing(spark.range(9)), str(tmp_path))
    assert sorted(values(read_json_lines(spark, str(tmp_path), schema))) == [0, 1]
    assert sorted(values(spark.read.text(str(tmp_path), pathGlobFilter="part-*"))) == [
        '{"id":0}',
        '{"id":1}',
    ]
    assert (tmp_path / "notes.txt").read_text() == "not ours"
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_superseded",
        "edition=current",
        "notes.txt",
    ]


def test_merge_on_read_keeps_latest_records_across_compactions(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ["key"], ["version"], max_pending=2)
    table.replace(
        spark.range(60_000).selectExpr("nullif(id, 0) AS key", "0 AS version")
    )
    expected = dict.fromkeys([None, *range(1, 60_000)], 0)
    for version, keys in [
        (2, [None, 1]),
        (1, [1, 2, 70_000]),
        (3, [2]),
        (4, range(30_000, 80_000)),
        (5, [None]),
    ]:
        table.merge(
            create_local_df(
                spark, [(key, version) for key in keys], "key bigint, version int"
            )
        )
        expected |= {key: max(version, expected.get(key, 0)) for key in keys}
        rows = table.read().collect()
        assert len(rows) == len(expected) and dict(rows) == expected
    labels = [
        version.label
        for version in VersionedDirectory(spark, str(tmp_path)).newest_first()
    ]
    assert labels.count("folded") == labels.count("full") == 2


def marked(value):
    match value:
        case str():
            return "[REDACTED:" in value
        case tuple((_, map_value)):
            return marked(map_value)
        case dict() | list():
            return any(
                map(marked, value.values() if isinstance(value, dict) else value)
            )
    return False


def test_publish_writes_redacted_tables_and_manifest(spark, any_tables, tmp_path):
    manifest_df = delivery.publish_redacted_database(spark, any_tables, str(tmp_path))
    expected = []
    for table in delivery.APPLICATION_TABLES:
        source, published = stored(any_tables, table), stored(tmp_path, table)
        for column in pq.read_table(f"{any_tables}/{table}.parquet").column_names:
            null_count = sum(row[column] is None for row in source)
            expected.append(
                (
                    table,
                    column,
                    len(source),
                    null_count,
                    sum(marked(row[column]) for row in published),
                )
            )
    assert list(map(tuple, manifest_df.collect())) == expected
    assert_same_rows(
        stored(tmp_path, "app_customers"),
        run_sql(redaction_sql.REDACTED_CUSTOMERS, any_tables),
    )
    raw_documents = {
        row["hook_id"]: model.decode(row["payload"])
        for row in stored(any_tables, "webhooks")
    }
    for row in stored(tmp_path, "webhooks"):
        document = raw_documents[row["hook_id"]]
        assert document is model.NOT_JSON or model.decode(
            row["payload"]
        ) == model.redact_document(document)
    (manifest_path,) = tmp_path.glob("_manifest/*/manifest.json")
    assert [
        json.loads(line) for line in manifest_path.read_text().splitlines()
    ] == collect_dicts(manifest_df)


def test_publish_resumes_without_exposing_partial_tables(spark, tmp_path):
    df = spark.range(50).selectExpr("id", "'a@b.co' AS email")
    with pytest.raises(Exception, match="lost the source"):
        publishing.publish_redacted(
            {"done": df, "tenant.stopped": failing(df)}, str(tmp_path)
        )
    assert ParquetFolder(spark, tmp_path).table_names() == [("public", "done")]
    manifest_df = publishing.publish_redacted(
        {"done": failing(df), "tenant.stopped": df}, str(tmp_path)
    )
    assert values(manifest_df.select("marked_rows")) == [0, 50, 0, 50]
    assert ParquetFolder(spark, tmp_path).table("tenant.stopped").count() == 50


def test_publish_rejects_copy_with_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        publishing, "redact_table", lambda df, _: df.selectExpr("nullif(id, 3) AS id")
    )
    with pytest.raises(publishing.CopyMismatch):
        publishing.publish_redacted({"numbers": spark.range(5)}, str(tmp_path))
    assert ParquetFolder(spark, tmp_path).table_names() == []


def test_publish_rejects_existing_table_from_another_writer(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/numbers.parquet")
    with pytest.raises(FileExistsError):
        publishing.publish_redacted({"numbers": spark.range(5)}, str(tmp_path))


def test_ingestion_is_idempotent(spark, data_dir, tmp_path):
    webhooks_df = (
        ParquetFolder(spark, data_dir).table("webhooks").filter("topic = 'charge'")
    )
    store = PayloadStore(
        spark,
        str(tmp_path),
        "hook_id",
        "payload",
        StructType.fromDDL(delivery.CHARGE_SCHEMA),
    )
    store.ingest(webhooks_df.filter("hook_id < 600"))
    # Simulate a failure between the run's two writes.
    next(tmp_path.glob("quarantine/*/_SUCCESS")).unlink()
    store.ingest(webhooks_df)
    store.ingest(webhooks_df)
    assert_same_rows(
        collect_dicts(store.outcomes()),
        collect_dicts(delivery.ingest_charge_webhooks(spark, data_dir)),
    )
    raw_payloads = {
        row["hook_id"]: row["payload"] for row in collect_dicts(webhooks_df)
    }
    quarantined = store.quarantined().collect()
    assert {row.outcome for row in quarantined} == {"malformed", "wrong_type"}
    for hook_id, _, payload in quarantined:
        if (document := model.decode(raw_payloads[hook_id])) is model.NOT_JSON:
            assert payload == model.redact(raw_payloads[hook_id])
        else:
            assert model.decode(payload) == model.redact_document(document)


def test_mirror_tolerates_out_of_order_batches_replays_and_failures(
    spark, data_dir, tmp_path
):
    customers_df, changes_df = (
        ParquetFolder(spark, data_dir)
        .tables("app_customers", "customer_changes")
        .values()
    )
    changes_df = changes_df.withColumnRenamed("customer_id", "id")
    mirror = RedactedMirror(spark, str(tmp_path), "id")
    with pytest.raises(FileNotFoundError):
        mirror.apply(changes_df)
    mirror.start_from(customers_df)
    for bucket in random.Random(2).sample([0, 1, 2, 3, 1], 5):
        mirror.apply(changes_df.filter(pmod(F.hash("change_id"), lit(4)) == bucket))
        mirror.start_from(customers_df)
    with pytest.raises(Exception, match="lost the source"):
        mirror.apply(failing(changes_df))
    assert_same_rows(
        collect_dicts(mirror.read()), run_sql(delivery_sql.CUSTOMER_MIRROR, data_dir)
    )
    emails = {
        row["email"]
        for table in ("app_customers", "customer_changes")
        for row in stored(data_dir, table)
    }
    on_disk = read_parquet_as_text(tmp_path)
    assert not [
        email
        for email in emails
        if model.redact(email) != email and repr(email) in on_disk
    ]


def test_archive_overwrites_only_published_date_partitions(spark, data_dir, tmp_path):
    log_df = ParquetFolder(spark, data_dir).table("statement_log")
    expected = run_sql(delivery_sql.STATEMENT_ARCHIVE, data_dir)
    archive = StatementArchive(spark, str(tmp_path))
    day = date(2025, 3, 9)
    archive.publish(log_df, last_day=day)
    archive.publish(log_df, first_day=date(2025, 3, 10))
    archive.publish(log_df, day, day)
    assert_same_rows(collect_dicts(archive.read()), expected)
    assert_same_rows(
        collect_dicts(spark.read.parquet(str(tmp_path)).select(*expected[0])), expected
    )
    assert_same_rows(
        collect_dicts(archive.read(day, day)),
        [row for row in expected if row["issued_on"] == day],
    )
    archive.publish(log_df.limit(0), day, day)
    assert_same_rows(
        collect_dicts(archive.read()),
        [row for row in expected if row["issued_on"] != day],
    )


def test_subset_tables_keep_all_columns_and_are_redacted(spark, data_dir, tmp_path):
    sampling.sample_with_children(spark, data_dir, str(tmp_path))
    for table in ("app_customers", "accounts", "payments", "support_tickets"):
        subset = pq.read_table(
            VersionedDirectory(spark, f"{tmp_path}/{table}").current()
        )
        assert subset.column_names == list(stored(data_dir, table)[0])
        assert "[REDACTED:email]" in str(subset.to_pylist())
