"""Publish redacted copies of tables using the write-audit-publish pattern."""

import json
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if

from veilframe.functions.names import DEFAULT_SCHEMA, TableName
from veilframe.functions.quoting import column, sql_name
from veilframe.functions.values import contains_marker
from veilframe.operators.redaction import redact_table
from veilframe.plans.shaping import run_concurrently, create_local_df
from veilframe.sources.files import Files
from veilframe.sources.versions import VersionedDirectory

_MANIFEST_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, marked_rows bigint"
_METRICS_FILE = "_measures.json"


class CopyMismatch(RuntimeError):
    """Raised when a written copy's row or null counts differ from its source's."""


def publish_redacted(
    tables: Mapping[str, DataFrame],
    target: str,
    json_columns: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Write ``<target>/<table>.parquet`` for each table, and a manifest under ``<target>/_manifest``.

    Each copy is staged, validated against its source and only then renamed into place, which requires a file system
    with atomic renames. Rerunning with the same target skips published tables, so each new release needs a new
    target. Returns the manifest: counts of rows, nulls and rows with a redaction marker, per table and column.
    """
    json_columns = json_columns or {}
    if unknown_tables := sorted(set(json_columns) - set(tables)):
        raise ValueError(
            f"JSON columns are given for tables that are not published: {unknown_tables}"
        )
    spark = next(iter(tables.values())).sparkSession
    fs = Files(spark, target)
    output_paths = {name: _place(target, TableName.parse(name)) for name in tables}

    def publish_table(name: str) -> list[dict[str, object]]:
        if not fs.exists(output_paths[name]):
            staging_path = f"{target}/_staging/{uuid.uuid4().hex}"
            metrics = _write_and_validate(
                tables[name], json_columns.get(name, ()), staging_path
            )
            fs.write_text(f"{staging_path}/{_METRICS_FILE}", json.dumps(metrics))
            fs.move(staging_path, output_paths[name])
        elif not fs.exists(f"{output_paths[name]}/{_METRICS_FILE}"):
            raise FileExistsError(
                f"{output_paths[name]} exists, but is not a published copy"
            )
        metrics = json.loads(fs.read_text(f"{output_paths[name]}/{_METRICS_FILE}"))
        return [{"table_name": name, **entry} for entry in metrics]

    manifest = [
        entry
        for entries in run_concurrently(spark, publish_table, tables)
        for entry in entries
    ]
    manifest_jsonl = "".join(json.dumps(entry) + "\n" for entry in manifest)
    VersionedDirectory(spark, f"{target}/_manifest").write_document(
        "manifest.json", manifest_jsonl
    )
    return create_local_df(
        spark, [list(entry.values()) for entry in manifest], _MANIFEST_SCHEMA
    )


def _place(target: str, name: TableName) -> str:
    schema_dir = target if name.schema == DEFAULT_SCHEMA else f"{target}/{name.schema}"
    return f"{schema_dir}/{name.table}.parquet"


def _write_and_validate(
    source_df: DataFrame, json_columns: Collection[str], path: str
) -> list[dict[str, object]]:
    """Write the redacted copy, validate it against source counts observed during the write, and return its metrics."""
    observation = Observation()
    redacted_df = redact_table(
        source_df.observe(observation, *_row_and_null_counts(source_df)), json_columns
    )
    redacted_df.write.parquet(path)
    written_df = source_df.sparkSession.read.schema(redacted_df.schema).parquet(path)
    marked_counts_expr = array(
        *[
            count_if(contains_marker(column(field.name), field.dataType))
            for field in written_df.schema
        ]
    )
    row_count, *null_counts, marked_counts = written_df.agg(
        *_row_and_null_counts(written_df), marked_counts_expr
    ).first()
    if [row_count, *null_counts] != list(observation.get.values()):
        raise CopyMismatch(
            f"The copy in {path} differs from its source in rows or nulls"
        )
    return [
        {
            "column_name": name,
            "row_count": row_count,
            "null_count": null_count,
            "marked_rows": marked_count,
        }
        for name, null_count, marked_count in zip(
            written_df.columns, null_counts, marked_counts
        )
    ]


def _row_and_null_counts(df: DataFrame) -> list[Column]:
    null_count_exprs = [
        f"count_if({sql_name(name)} IS NULL) AS nulls{i}"
        for i, name in enumerate(df.columns)
    ]
    return [F.expr(expr) for expr in ("count(*) AS rows", *null_count_exprs)]
