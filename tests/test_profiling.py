"""Tests for profiling, estimation, key discovery and sampling behavior that SQL alone cannot verify."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests import model
from tests.support import settings, stored, values
from veilframe import ParquetFolder
from veilframe.functions.measures import character_entropy, passes_luhn, format_size
from veilframe.jobs import catalog, exposure, profiling
from veilframe.operators.catalog import table_inventory
from veilframe.operators.exposure import estimate_exposure
from veilframe.operators.key_discovery import (
    find_candidate_foreign_keys,
    find_minimal_keys,
)
from veilframe.operators.profiling import distinct_estimates
from veilframe.operators.sampling import keyed_sample
from veilframe.plans.shaping import create_local_df


def test_inventory(spark, any_tables):
    expected = []
    for name in sorted(profiling.WAREHOUSE_TABLES):
        path = Path(any_tables, f"{name}.parquet")
        size = sum(
            file.stat().st_size
            for file in (path.iterdir() if path.is_dir() else [path])
        )
        expected.append((name, *pq.read_table(path).shape, size))
    assert (
        list(map(tuple, profiling.table_inventory(spark, any_tables).collect()))
        == expected
    )


def test_inventory_reports_size_on_disk(spark, tmp_path):
    table_dir = tmp_path / "with space" / "numbers.parquet"
    spark.range(9).selectExpr("id", "concat('a:[', id % 2) AS part").write.partitionBy(
        "part"
    ).parquet(str(table_dir))
    with settings(spark, {"spark.sql.sources.fileCompressionFactor": "4"}):
        row = table_inventory(ParquetFolder(spark, table_dir.parent)).first()
    assert row.total_bytes == sum(
        path.stat().st_size for path in table_dir.rglob("part-*")
    )


def test_inventory_includes_unreadable_tables(spark, tmp_path):
    (tmp_path / "broken.parquet").write_text("deliberately not Parquet")
    rows = table_inventory(
        ParquetFolder(spark, tmp_path), ["missing", "broken"]
    ).collect()
    assert list(map(tuple, rows)) == [
        ("broken", None, None, None),
        ("missing", None, None, None),
    ]


def test_distinct_estimates(spark, any_tables):
    rows = profiling.approx_distinct_profile(spark, any_tables).collect()
    tables = {
        name: stored(any_tables, name) for name in {row.table_name for row in rows}
    }
    assert len(rows) == 23
    for table, column, non_null_count, estimate in rows:
        non_null_values = [
            row[column] for row in tables[table] if row[column] is not None
        ]
        assert non_null_count == len(non_null_values) >= estimate
        assert abs(estimate - len(set(non_null_values))) <= max(
            2, 0.05 * len(set(non_null_values))
        )


def test_distinct_estimates_at_high_cardinality(spark):
    df = spark.range(2_000_000).selectExpr(
        "id", "'' AS blank", "map(id % 3, 1) AS entries"
    )
    id_count, blank_count, map_count = values(
        distinct_estimates(df).select("distinct_estimate")
    )
    assert (id_count, blank_count, map_count) == (
        pytest.approx(2_000_000, rel=0.05),
        1,
        3,
    )


def test_length_quantiles(spark, any_tables):
    rows = profiling.approx_length_quantiles(spark, any_tables).collect()
    assert len(rows) == 16
    for table, column, percentile, count, estimate in rows:
        lengths = sorted(
            len(row[column])
            for row in stored(any_tables, table)
            if row[column] is not None
        )
        assert count == len(lengths)
        if percentile == 100 or not lengths:
            assert estimate == max(lengths, default=None)
        else:
            assert estimate in lengths
            assert (
                bisect_left(lengths, estimate) <= (percentile / 100 + 0.005) * count + 1
            )
            assert (
                bisect_right(lengths, estimate)
                >= (percentile / 100 - 0.005) * count - 1
            )


def test_exposure_estimates(spark, any_tables):
    rows = exposure.estimate_exposure(spark, any_tables).collect()
    assert len(rows) == 18
    for table, column, count, sample_size, share in rows:
        changed = [
            model.redact(row[column]) != row[column]
            for row in stored(any_tables, table)
        ]
        assert sample_size <= count == len(changed)
        assert share == (
            pytest.approx(sum(changed) / count, abs=0.02 * any(changed))
            if count
            else None
        )


def test_exposure_sample_covers_full_table(spark):
    df = spark.range(600_000).selectExpr("if(id < 400000, 'plain', 'a@b.co') AS note")
    estimate = estimate_exposure({"notes": df}).first()
    assert estimate.sampled_rows <= 50_000 and estimate.changed_share == pytest.approx(
        1 / 3, abs=0.02
    )


def test_declared_keys(spark, any_tables):
    table_names = {
        row["table_id"]: row["table_name"]
        for row in stored(any_tables, "catalog_tables")
        if row["schema_name"] == "public"
        and Path(any_tables, f"{row['table_name']}.parquet").exists()
    }
    catalog_columns = [
        row
        for row in stored(any_tables, "catalog_columns")
        if row["table_id"] in table_names
    ]
    expected = []
    for table_id, name in table_names.items():
        rows, columns = stored(any_tables, name), [
            row for row in catalog_columns if row["table_id"] == table_id
        ]
        pk_positions = {
            row["column_name"]: row["pk_position"]
            for row in columns
            if row["pk_position"]
        }
        if pk_columns := sorted(pk_positions, key=pk_positions.get):
            distinct_keys = {
                key
                for row in rows
                if None not in (key := tuple(row[column] for column in pk_columns))
            }
            counts = (
                len(rows),
                len(rows) - len(distinct_keys),
                len(rows) == len(distinct_keys),
            )
            expected.append(
                (f"public.{name}", "primary", ",".join(pk_columns), None, None, *counts)
            )
        for fk in (row for row in columns if row["ref_table_id"] in table_names):
            parent, counts = table_names[fk["ref_table_id"]], (None, None, None)
            if fk["ref_column"]:
                valid_keys = {
                    None,
                    *(row[fk["ref_column"]] for row in stored(any_tables, parent)),
                }
                orphan_count = sum(
                    row[fk["column_name"]] not in valid_keys for row in rows
                )
                counts = (len(rows), orphan_count, not orphan_count)
            labels = (
                f"public.{name}",
                "foreign",
                fk["column_name"],
                f"public.{parent}",
                fk["ref_column"],
            )
            expected.append((*labels, *counts))
    assert bool(expected) == bool(table_names)
    assert sorted(
        map(tuple, catalog.declared_key_check(spark, any_tables).collect())
    ) == sorted(expected)


def test_candidate_keys_are_validated_on_full_table(spark):
    df = spark.range(0, 900, 1, 1).selectExpr(
        "id",
        "id % 899 AS late_repeat",
        "id DIV 30 AS a",
        "id % 30 AS b",
        "nullif(id, 500) AS holed",
        "map(1, id) AS m",
    )
    expected = [("id",), ("late_repeat", "a"), ("late_repeat", "b"), ("a", "b")]
    assert find_minimal_keys(df) == expected
    assert find_minimal_keys(df.union(df.limit(1))) == []


@pytest.mark.parametrize("rows", [100_000, 100_001])
def test_timestamp_key_is_found_across_dst_transition_at_any_size(spark, rows):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timestamps_df = spark.range(rows).selectExpr(
            "timestamp_seconds(1762059600 + id) AS moment"
        )
        assert find_minimal_keys(timestamps_df) == [("moment",)]


def test_key_discovery_beyond_grouping_column_limit(spark):
    df = spark.range(6).selectExpr(
        *[f"id AS c{i}" for i in range(70)], "id % 2 AS a", "id % 3 AS b"
    )
    assert find_minimal_keys(df) == [(f"c{i}",) for i in range(70)] + [("a", "b")]


def test_foreign_key_discovery_with_more_than_64_columns(spark):
    wide_df = spark.range(10).selectExpr(
        *[f"id + {offset} AS c{offset}" for offset in range(70)]
    )
    child_columns = [("wide", name) for name in wide_df.columns]
    actual = find_candidate_foreign_keys(
        {"wide": wide_df, "parent": spark.range(72)}, child_columns, [("parent", "id")]
    ).collect()
    assert [(row.matched_values, row.is_candidate) for row in actual] == [
        (min(10, 72 - offset), offset <= 63) for offset in range(70)
    ]


def test_keyed_samples_are_nested_and_ignore_partitioning_and_duplicates(spark):
    df = spark.range(500)
    small_sample, large_sample = (
        set(values(keyed_sample(df, "id", 1, limit))) for limit in (5, 5000)
    )
    duplicated_df = (
        df.select("id", explode(sequence(lit(1), lit(30)))).select("id").repartition(7)
    )
    assert (
        len(small_sample) == 5
        and len(large_sample) == 100
        and small_sample < large_sample
    )
    assert sorted(values(keyed_sample(duplicated_df, "id", 1, 5))) == sorted(
        small_sample
    )
    assert set(values(keyed_sample(df, "id", 2, 5))) != small_sample
    assert values(keyed_sample(df, "id", 1, 0)) == []


def test_format_size(spark):
    sizes = {
        None: None,
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10240 * 1024 - 513: "10239 kB",
        10240 * 1024 - 512: "10 MB",
        2**63 - 1: "8192 PB",
    }
    assert values(
        create_local_df(spark, zip(sizes), "n bigint").select(format_size(col("n")))
    ) == list(sizes.values())


def test_luhn_check_and_entropy(spark):
    # Synthetic card numbers: one valid, one invalid, and two valid ones written with non-ASCII digits.
    cards = [
        "4000 0000-0000 0002",
        "4000000000000003",
        "٤" + "٠" * 14 + "٢",
        "𝟜" + "𝟘" * 14 + "𝟚",
    ]
    luhn_df = create_local_df(spark, zip(cards), "n string").select(
        passes_luhn(col("n"))
    )
    assert values(luhn_df) == [True, False, True, True]
    text_df = create_local_df(spark, zip(["aaaa", "aAbB", "aabc"]), "t string")
    assert values(text_df.select(character_entropy(col("t")))) == pytest.approx(
        [0, 2, 1.5]
    )
