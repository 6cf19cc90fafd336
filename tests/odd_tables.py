"""Synthetic edge-case copies of the test tables: nulls, duplicate rows, skewed keys and empty tables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Columns that are never null, in addition to each table's first column.
NON_NULL_COLUMNS = {
    "customer_changes": {"changed_at", "customer_id", "op"},
    "accounts": {"created_at", "login"},
    "support_tickets": {"opened_at"},
    "webhooks": {"sent_at"},
    "statement_log": {"issued_at", "session_id"},
    "tool_calls": {"called_at"},
    "catalog_tables": {"kind", "schema_name", "table_name"},
    "catalog_columns": {"column_name", "data_type", "is_nullable", "ordinal"},
    "catalog_indexes": {"index_name", "definition"},
    "agent_statements": {"issued_at", "session_id"},
}
TABLES_WITH_DUPLICATES = {
    "customer_changes",
    "app_logs",
    "webhooks",
    "statement_log",
    "agent_statements",
}
SKEWED_COLUMNS = {
    "customer_id",
    "session_id",
    "db_user",
    "service",
    "stripe_key",
    "o_custkey",
}


def write_edge_case_copy(source: Path, target: Path) -> None:
    """Copy the tables with about 10% nulls, a hot key on a third of the rows, and one heavily duplicated row."""
    for path in sorted(source.glob("*.parquet")):
        rng = random.Random(path.stem)
        table = pq.read_table(path)
        key_column, *other_columns = table.column_names
        rows = table.to_pylist()
        if path.stem in TABLES_WITH_DUPLICATES:
            rows = list({row[key_column]: row for row in rows}.values())
        for column in other_columns:
            hot_key = next(
                (row[column] for row in rows if row[column] is not None), None
            )
            for row in rows:
                if column in SKEWED_COLUMNS and rng.random() < 1 / 3:
                    row[column] = hot_key
                elif (
                    column not in NON_NULL_COLUMNS.get(path.stem, ())
                    and rng.random() < 0.1
                ):
                    row[column] = None
        if path.stem in TABLES_WITH_DUPLICATES | {"payments"}:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        (target / path.name).mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                target / path.name / f"{part}.parquet",
            )


def write_empty_copy(source: Path, target: Path) -> None:
    for path in source.glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), target / path.name)
