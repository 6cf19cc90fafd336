"""Tests for the query plan properties that jobs need to scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    physical_plan,
    collect_dicts,
    settings,
)
from veilframe import Inspector, ParquetFolder, redact_table
from veilframe.jobs import catalog, exposure, profiling, user_queries
from veilframe.jobs.inputs import APPLICATION_TABLES
from veilframe.operators.statement_audit import classify
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.shaping import repartition_small_input
from veilframe.plans.workspace import make_unique_path, checkpoint, get_checkpoint_dir


@pytest.fixture
def database(spark, data_dir):
    return ParquetFolder(spark, data_dir)


def final_plan(df):
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("table", ["app_logs", "accounts", "profiles"])
def test_redaction_avoids_shuffles_and_python_udfs(database, table):
    assert not re.search(
        "Exchange|Python", physical_plan(redact_table(database.table(table)))
    )


def test_redaction_preserves_predicate_pushdown_and_column_pruning(database):
    plan = physical_plan(
        redact_table(database.table("app_logs"))
        .filter("customer_id = 7")
        .select("message")
    )
    assert (
        "EqualTo(customer_id,7)" in plan
        and "ReadSchema: struct<customer_id:bigint,message:string>" in plan
    )


def test_filter_does_not_recompute_classification(database):
    classified_df = classify(database.table("statement_log"))
    filtered_plan = physical_plan(
        classified_df.filter("is_read_only AND size(forbidden) = 0")
    )
    assert (
        filtered_plan.count("regexp_replace")
        == physical_plan(classified_df).count("regexp_replace")
        == 3
    )
    assert not re.search("Exchange|Python", filtered_plan)


def test_samples_and_capped_queries_use_top_k(spark, database, data_dir):
    sample_plan = physical_plan(
        Inspector(database, redact=True).sample_rows("app_logs")
    )
    assert (
        "TakeOrderedAndProject(limit=10" in sample_plan
        and "Exchange" not in sample_plan
    )
    capped_plan = physical_plan(user_queries.capped_join_aggregate(spark, data_dir))
    assert (
        "TakeOrderedAndProject(limit=100" in capped_plan
        and "rangepartitioning" not in capped_plan
    )


def test_redaction_does_not_turn_top_k_into_global_sort(database):
    inspector = Inspector(database, redact=True, json_columns={"webhooks": ["payload"]})
    nested_sql = "SELECT concat(memo, email) FROM (SELECT * FROM payments ORDER BY amount LIMIT 500)"
    for df in (inspector.sample_rows("webhooks"), inspector.safe_select(nested_sql)):
        assert "TakeOrderedAndProject" in physical_plan(
            df
        ) and "rangepartitioning" not in physical_plan(df)


@pytest.mark.parametrize(
    "job", [profiling.frequent_values, user_queries.capped_window_query]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, job):
    assert re.search(r"WindowGroupLimit .*Partial", physical_plan(job(spark, data_dir)))


@pytest.mark.parametrize(
    "job",
    [
        exposure.leaked_key_owners,
        exposure.exposure_by_column,
        user_queries.capped_window_query,
    ],
)
def test_log_messages_are_scanned_once(spark, data_dir, job):
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            len(
                re.findall(
                    r"FileScan parquet \[[^]]*message", final_plan(job(spark, data_dir))
                )
            )
            == 1
        )


def test_declared_key_check_scans_each_table_once(spark, data_dir):
    with settings(spark, LARGE_TABLE_CONF):
        plan = physical_plan(catalog.declared_key_check(spark, data_dir))
    assert (
        plan.count("FileScan") == len(APPLICATION_TABLES)
        and plan.count("Exchange") <= 4
    )


def test_duplicate_payments_trigger_aqe_skew_join(spark, database, tmp_path):
    payments_df = database.table("payments")
    duplicates_df = (
        payments_df.dropna()
        .limit(1)
        .select("*", explode(sequence(lit(1), lit(500_000))))
        .drop("col")
    )
    payments_df.union(duplicates_df).repartition(8).write.parquet(
        f"{tmp_path}/payments.parquet"
    )
    database.table("support_tickets").write.parquet(
        f"{tmp_path}/support_tickets.parquet"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, LARGE_TABLE_CONF | skew_conf):
        assert "skew=true" in final_plan(
            user_queries.capped_subquery(spark, str(tmp_path))
        )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_hot_key_is_distributed_across_partitions(spark, hot_key, how):
    fact_df = spark.range(30_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 4999) AS key"
    )
    lookup_df = spark.range(4000).selectExpr(
        "CAST(id AS INT) AS key", "id * 2 AS value"
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = skew_aware_join(
            fact_df, lookup_df, ["key"], spread_by="id", how=how
        )
        assert_same_rows(
            collect_dicts(joined_df), collect_dicts(fact_df.join(lookup_df, "key", how))
        )
        max_partition_rows = (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < 30_000 / 4


def test_skew_aware_join_uses_plain_join_without_hot_keys(spark):
    fact_df = spark.range(30_000).selectExpr("id", "id % 4999 AS key")
    lookup_df = spark.range(4000).toDF("key")
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            physical_plan(
                skew_aware_join(fact_df, lookup_df, ["key"], spread_by="id")
            ).count("Exchange")
            == 2
        )
    assert (
        "Hint"
        not in skew_aware_join(fact_df, lookup_df, ["key"], spread_by="id")
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_only_small_inputs_are_repartitioned(spark):
    large_df = spark.range(10**9)
    small_df = spark.range(0, 10**5, 1, 1)
    assert repartition_small_input(large_df) is large_df
    assert "RoundRobinPartitioning" in physical_plan(repartition_small_input(small_df))


def test_checkpoint_uses_configured_dir_and_survives_shuffle_loss(spark, tmp_path):
    original_dir = get_checkpoint_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            checkpointed_df = checkpoint(
                spark.range(1000).selectExpr("uuid() AS id").repartition(4)
            )
    spark.sparkContext.setCheckpointDir(original_dir)
    rows = checkpointed_df.collect()
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark._jsc.sc().env().executorId()
    )
    assert list(tmp_path.rglob("part-*")) and checkpointed_df.collect() == rows


def test_intermediate_data_uses_shared_checkpoint_dir(spark):
    assert make_unique_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(spark)
    )
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    yarn_session = SimpleNamespace(sparkContext=yarn_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(yarn_session)
