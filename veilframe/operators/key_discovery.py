"""Infer undeclared candidate keys and foreign keys from the data."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations, compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit
from pyspark.sql.types import MapType, VariantType

from veilframe.functions.quoting import column, sql_name, sql_string
from veilframe.functions.values import contains_type
from veilframe.plans.shaping import run_concurrently, create_local_df, union_all

ColumnSet = tuple[str, ...]
TableColumn = tuple[str, str]

_MAX_SETS_PER_GROUPING = 64  # Spark's column limit for grouping sets; also a reasonable cap on the number of sets
_BITS_PER_WORD = 64


def find_candidate_keys(
    tables: Mapping[str, DataFrame], max_width: int = 2
) -> DataFrame:
    """Return each table's minimal unique, non-null column sets of up to ``max_width`` columns."""
    spark = next(iter(tables.values())).sparkSession
    keys_per_table = run_concurrently(
        spark, lambda table: find_minimal_keys(table, max_width), tables.values()
    )
    rows = [
        (name, ",".join(key), len(key))
        for name, keys in zip(tables, keys_per_table)
        for key in keys
    ]
    return create_local_df(
        spark, rows, "table_name string, key_columns string, width int"
    )


def find_minimal_keys(df: DataFrame, max_width: int = 2) -> list[ColumnSet]:
    """Search the full table for keys of increasing width, skipping columns with nulls and supersets of known keys.

    A column set is pruned if the product of its columns' cardinalities is less than the row count.
    """
    names = [
        field.name
        for field in df.schema
        if not contains_type(field.dataType, (MapType, VariantType))
    ]
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *[f"count({sql_name(name)})" for name in names]
    ).first()
    non_null_columns = [
        name for name, count in zip(names, non_null_counts) if count == row_count > 0
    ]
    keys: list[ColumnSet] = []
    cardinalities: dict[ColumnSet, int] = {}
    for width in range(1, max_width + 1):
        minimal_sets = [
            key
            for key in combinations(non_null_columns, width)
            if not any(set(known_key) < set(key) for known_key in keys)
        ]
        candidates = [
            key
            for key in minimal_sets
            if math.prod(cardinalities.get((name,), row_count) for name in key)
            >= row_count
        ]
        cardinalities |= _distinct_counts(df, candidates)
        keys += [key for key in candidates if cardinalities[key] == row_count]
    return keys


def _distinct_counts(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    """Return the exact distinct count of each column set, batched with grouping sets. Columns must not contain nulls."""
    if not column_sets:
        return {}
    names = list(dict.fromkeys(name for key in column_sets for name in key))
    if len(names) > _MAX_SETS_PER_GROUPING or len(column_sets) > _MAX_SETS_PER_GROUPING:
        midpoint = len(column_sets) // 2
        return _distinct_counts(df, column_sets[:midpoint]) | _distinct_counts(
            df, column_sets[midpoint:]
        )
    columns = {name: column(name) for name in names}
    groups = df.groupingSets(
        [[columns[name] for name in key] for key in column_sets], *columns.values()
    ).agg(lit(True))
    mask_counts = (
        groups.groupBy(array(*[col.isNotNull() for col in columns.values()]))
        .count()
        .collect()
    )
    counts = {frozenset(compress(names, mask)): count for mask, count in mask_counts}
    return {key: counts[frozenset(key)] for key in column_sets}


def find_candidate_foreign_keys(
    tables: Mapping[str, DataFrame],
    child_columns: Sequence[TableColumn],
    parent_columns: Sequence[TableColumn],
    min_percent: int = 90,
) -> DataFrame:
    """Count how many distinct values of each child column occur in each parent column of another table.

    To avoid pairwise joins, a single aggregation by value builds a bitmask of the columns containing each value, and
    the counts for every pair are derived from those bitmasks. The columns must have comparable types.
    """
    all_columns = dict.fromkeys([*child_columns, *parent_columns])
    bit_positions = {
        table_column: divmod(index, _BITS_PER_WORD)
        for index, table_column in enumerate(all_columns)
    }

    def unpivot_table(table: str) -> DataFrame:
        cell_exprs = [
            f"struct({sql_name(column_name)} AS value, {word} AS word, shiftleft(1L, {bit}) AS bit)"
            for (table_name, column_name), (word, bit) in bit_positions.items()
            if table_name == table
        ]
        return tables[table].selectExpr(f"inline(array({', '.join(cell_exprs)}))")

    def build_membership_sql(table_column: TableColumn) -> str:
        return "getbit(marks{}, {}) = 1".format(*bit_positions[table_column])

    def build_pair_sql(child: TableColumn, parent: TableColumn) -> str:
        labels = zip(
            ("from_table", "from_column", "to_table", "to_column"), (*child, *parent)
        )
        return (
            f"struct({', '.join(f'{sql_string(text)} AS {label}' for label, text in labels)}, "
            f"count_if({build_membership_sql(child)}) AS distinct_values, "
            f"count_if({build_membership_sql(child)} AND {build_membership_sql(parent)}) AS matched_values)"
        )

    pair_exprs = [
        build_pair_sql(child, parent)
        for child in child_columns
        for parent in parent_columns
        if child[0] != parent[0]
    ]
    if not pair_exprs:
        raise ValueError("No child column has a parent in another table")
    word_indices = sorted({word for word, _ in bit_positions.values()})
    values_df = union_all(
        map(unpivot_table, dict.fromkeys(table for table, _ in bit_positions))
    ).filter("value IS NOT NULL")
    bitmask_exprs = [
        expr(f"bit_or(if(word = {word}, bit, 0L)) AS marks{word}")
        for word in word_indices
    ]
    bitmasks_df = values_df.groupBy("value").agg(*bitmask_exprs)
    return bitmasks_df.selectExpr(
        f"inline_outer(array({', '.join(pair_exprs)}))"
    ).selectExpr(
        "*",
        "try_divide(matched_values, distinct_values) AS containment",
        f"distinct_values > 0 AND 100 * matched_values >= {int(min_percent)} * distinct_values AS is_candidate",
    )
