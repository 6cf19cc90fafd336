"""Train models on application data to detect what the static rules miss."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.jobs.inputs import (
    CUSTOMER_FIELDS,
    read_text_tables,
    read_table,
    read_text_table,
)
from veilframe.learning.reviewed_sessions import predict_reviews
from veilframe.learning.sensitive_text import score_sensitivity
from veilframe.learning.unusual_sessions import rank_sessions
from veilframe.learning.value_kinds import ValueKinds, cells
from veilframe.plans.workspace import make_unique_path


def learn_sensitive_tickets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on labelled tickets and predict the probability that each ticket is sensitive."""
    tickets_df = read_text_table(spark, data_dir, "support_tickets")
    model_dir = target or make_unique_path(spark, "model")
    return score_sensitivity(
        tickets_df, "ticket_id", ["subject", "body"], "review_label", model_dir
    )


def learn_value_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the customer table and classify each value in the change feed using only its text."""
    customers_df, changes_df = read_text_tables(
        spark, data_dir, "app_customers", "customer_changes"
    ).values()
    model = ValueKinds.learn(customers_df, CUSTOMER_FIELDS)
    return (
        model.predict(cells(changes_df, CUSTOMER_FIELDS, keep=["change_id"]))
        .drop("value")
        .distinct()
    )


def learn_unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sessions by evidence of probing the read-only check or paginating to bypass the row limit."""
    return rank_sessions(read_text_table(spark, data_dir, "statement_log"))


def learn_reviewed_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on labelled agent sessions and predict the probability that each session is flagged in review."""
    log_df = read_text_table(spark, data_dir, "agent_statements")
    reviews_df = read_table(spark, data_dir, "session_reviews")
    return predict_reviews(
        log_df, reviews_df, target or make_unique_path(spark, "model")
    )
