"""Primary and foreign key validation. Rows are pre-aggregated per key, so a hot key shuffles one row per task."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType

from veilframe.functions.quoting import column, sql_name
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.shaping import create_local_df, union_all
from veilframe.sources.json_lines import to_json_compatible


class ForeignKeyTarget(NamedTuple):
    """The target of a foreign key: the child's ``columns`` map by position to the ``key`` columns of ``table``."""

    columns: Sequence[str]
    table: DataFrame
    key: Sequence[str]

    def known_keys(self, flag_col: str) -> DataFrame:
        """Return the distinct parent keys, aliased to the child's column names, with ``flag_col`` set to true."""
        key_cols = [
            column(parent).alias(child)
            for child, parent in zip(self.columns, self.key, strict=True)
        ]
        return self.table.select(*key_cols).distinct().withColumn(flag_col, lit(True))


class KeyConstraint(NamedTuple):
    """A constraint on ``columns`` of a named table: a foreign key if ``to_table`` is set, otherwise a primary key."""

    table: str
    columns: Sequence[str]
    to_table: str | None = None
    to_columns: Sequence[str] = ()

    def types(self, tables: Mapping[str, DataFrame]) -> tuple[DataType, ...]:
        """Return the common types used to compare key values. Spark raises on missing or incompatible columns."""
        keys_df = tables[self.table].select(*map(column, self.columns))
        if self.to_table:
            keys_df = keys_df.union(
                tables[self.to_table].select(*map(column, self.to_columns))
            )
        return tuple(field.dataType for field in keys_df.schema)

    def fits(self, tables: Mapping[str, DataFrame]) -> bool:
        """Return whether the key columns exist under these exact names and have compatible types."""
        sides = [
            (self.table, self.columns),
            (self.to_table or self.table, self.to_columns),
        ]
        try:
            return all(
                set(names) <= set(tables[table].columns) for table, names in sides
            ) and bool(self.types(tables))
        except AnalysisException:
            return False


def compute_key_metrics(
    tables: Mapping[str, DataFrame], constraints: Sequence[KeyConstraint]
) -> DataFrame:
    """Compute ``row_count, null_key_rows, duplicated_keys, surplus_rows`` and ``orphan_rows`` per ``key_no``.

    Uses one scan per table and three shuffles, regardless of the number of constraints. The values of all key columns
    and referenced columns are unpivoted and counted. A value is an orphan if it never occurs in the referenced columns.
    """
    target_ids = {}
    structs_by_table = defaultdict(list)

    def add_key_struct(
        table: str,
        names: Sequence[str],
        types: Sequence[DataType],
        target_id: int,
        key_no: int,
    ) -> None:
        string_cols = [
            to_json_compatible(column(name).try_cast(dtype), dtype).cast("string")
            for name, dtype in zip(names, types)
        ]
        value = when(_all_not_null(names), array(*string_cols)).alias("value")
        structs_by_table[table].append(
            struct(lit(target_id).alias("target"), value, lit(key_no).alias("key_no"))
        )

    for key_no, key in enumerate(constraints):
        types = key.types(tables)
        target_id = (
            target_ids.setdefault((key.to_table, *key.to_columns, types), key_no)
            if key.to_table
            else key_no
        )
        add_key_struct(key.table, key.columns, types, target_id, key_no)
        if key.to_table and target_id == key_no:
            add_key_struct(key.to_table, key.to_columns, types, target_id, -1)

    unpivoted_df = union_all(
        tables[table].select(inline(array(*structs)))
        for table, structs in structs_by_table.items()
    )
    counts_df = unpivoted_df.groupBy("target", "value", "key_no").count()
    counts_df = counts_df.withColumn(
        "known", F.min("key_no").over(Window.partitionBy("target", "value")) < 0
    )
    zero_counts_df = create_local_df(
        unpivoted_df.sparkSession,
        [(key_no, 0) for key_no in range(len(constraints))],
        "key_no int, count long",
    )
    row_count = col("count")
    key_not_null = col("value").isNotNull()
    grouped_by_key = union_all(
        [counts_df.filter("key_no >= 0"), zero_counts_df]
    ).groupBy("key_no")
    return grouped_by_key.agg(
        _sum_or_zero(row_count).alias("row_count"),
        _sum_or_zero(when(~key_not_null, row_count)).alias("null_key_rows"),
        count_if(key_not_null & (row_count > 1)).alias("duplicated_keys"),
        _sum_or_zero(when(key_not_null, row_count - 1)).alias("surplus_rows"),
        _sum_or_zero(when(key_not_null & ~col("known"), row_count)).alias(
            "orphan_rows"
        ),
    )


def check_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with counts of rows, null-key rows, duplicated keys and surplus rows, plus a ``holds`` flag."""
    is_duplicate = _all_not_null(key_cols) & (col("_rows") > 1)
    totals_df = _count_rows_per_key(df, key_cols).agg(
        _sum_or_zero(col("_rows")).alias("row_count"),
        _sum_or_zero(when(~_all_not_null(key_cols), col("_rows"))).alias(
            "null_key_rows"
        ),
        count_if(is_duplicate).alias("duplicated_keys"),
        _sum_or_zero(when(is_duplicate, col("_rows") - 1)).alias("surplus_rows"),
    )
    return totals_df.withColumn(
        "holds", expr("null_key_rows = 0 AND duplicated_keys = 0")
    )


def check_foreign_key(child_df: DataFrame, parent: ForeignKeyTarget) -> DataFrame:
    """Return one row with counts of checked, null-key and orphan rows and of orphan keys, plus a ``holds`` flag."""
    key_not_null = _all_not_null(parent.columns)
    is_orphan = key_not_null & col("_known").isNull()
    keys_df = _count_rows_per_key(child_df, parent.columns).join(
        parent.known_keys("_known"), list(parent.columns), "left"
    )
    totals_df = keys_df.agg(
        _sum_or_zero(when(key_not_null, col("_rows"))).alias("checked_rows"),
        _sum_or_zero(when(~key_not_null, col("_rows"))).alias("null_key_rows"),
        _sum_or_zero(when(is_orphan, col("_rows"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
    return totals_df.withColumn("holds", col("orphan_rows") == 0)


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], parents: Mapping[str, ForeignKeyTarget]
) -> DataFrame:
    """Return the keys that are duplicated or have an orphan row.

    ``versions`` counts a key's distinct rows, so 1 means exact duplicates only. Each entry of ``parents`` adds a
    boolean column of that name, true if any of the key's rows has no match in that parent.
    """
    versions_df = _count_rows_per_key(df, df.columns)
    required_cols = dict.fromkeys(
        [
            *key_cols,
            *(name for parent in parents.values() for name in parent.columns),
            "_rows",
        ]
    )
    versions_df = versions_df.select(*map(column, required_cols))
    for flag_col, parent in parents.items():
        versions_df = skew_aware_join(
            versions_df,
            parent.known_keys(flag_col),
            parent.columns,
            spread_by=key_cols[0],
        )
    orphan_flags = [
        bool_or(_all_not_null(parent.columns) & column(flag_col).isNull()).alias(
            flag_col
        )
        for flag_col, parent in parents.items()
    ]
    per_key_df = versions_df.groupBy(*map(column, key_cols)).agg(
        F.sum("_rows").alias("row_count"), count("*").alias("versions"), *orphan_flags
    )
    return per_key_df.filter(" OR ".join(["row_count > 1", *map(sql_name, parents)]))


def _count_rows_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*map(column, key_cols)).agg(count("*").alias("_rows"))


def _all_not_null(key_cols: Sequence[str]) -> Column:
    if not key_cols:
        raise ValueError("A key needs at least one column")
    return expr(" AND ".join(f"{sql_name(name)} IS NOT NULL" for name in key_cols))


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
