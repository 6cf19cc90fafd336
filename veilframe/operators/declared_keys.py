"""Validate a catalog's key constraints against copies of its tables, where they are not enforced."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from veilframe.operators.catalog import Catalog
from veilframe.operators.keys import KeyConstraint, compute_key_metrics
from veilframe.plans.shaping import create_local_df
from veilframe.sources.databases import Database

_KEY_LABELS_SCHEMA = "key_no int, table_name string, key_type string, key_columns string, to_table string, to_column string"
_KEY_METRICS_SCHEMA = "key_no int, row_count long, null_key_rows long, surplus_rows long, orphan_rows long"


def check_declared_keys(catalog: Catalog, database: Database) -> DataFrame:
    """Return one validation row per declared primary or foreign key whose tables exist in the database.

    ``violating_rows`` counts null-key rows and extra duplicates for a primary key, and orphan rows for a foreign key.
    The counts are null if the declaration does not match the stored schemas. Only declarations for existing tables are
    collected to the driver, because they determine which columns to read; each of those tables is then scanned once.
    """
    key_columns = catalog.key_columns(database).collect()
    primary_keys = defaultdict(list)
    pk_columns = [row for row in key_columns if row.pk_position is not None]
    for row in sorted(pk_columns, key=lambda row: (row.pk_position, row.ordinal)):
        primary_keys[row.table_name].append(row.column_name)
    keys = [KeyConstraint(*entry) for entry in primary_keys.items()]
    keys += [
        KeyConstraint(row.table_name, [row.column_name], row.to_table, [row.ref_column])
        for row in key_columns
        if row.to_table
    ]

    tables = database.tables(
        *{name for key in keys for name in (key.table, key.to_table) if name}
    )
    applicable_keys, labels = [], []
    for key in keys:
        key_no = len(applicable_keys) if key.fits(tables) else None
        applicable_keys += [] if key_no is None else [key]
        key_type = "foreign" if key.to_table else "primary"
        labels.append(
            (
                key_no,
                key.table,
                key_type,
                ",".join(key.columns),
                key.to_table,
                *key.to_columns,
            )
        )
    metrics_df = (
        compute_key_metrics(tables, applicable_keys)
        if applicable_keys
        else create_local_df(database.spark, [], _KEY_METRICS_SCHEMA)
    )
    labels_df = create_local_df(database.spark, labels, _KEY_LABELS_SCHEMA)
    violation_count = expr(
        "if(key_type = 'primary', null_key_rows + surplus_rows, orphan_rows)"
    )
    return labels_df.join(metrics_df, "key_no", "left").select(
        *labels_df.columns[1:],
        "row_count",
        violation_count.alias("violating_rows"),
        (violation_count == 0).alias("holds")
    )
