"""Tests for the ML models, evaluated on held-out data."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests import model
from tests.support import LARGE_TABLE_CONF, collect_dicts, settings, stored, values
from veilframe.jobs import learning
from veilframe.jobs.inputs import CUSTOMER_FIELDS, read_table, read_text_table
from veilframe.learning.reviewed_sessions import predict_reviews
from veilframe.learning.sensitive_text import score_sensitivity, extract_terms
from veilframe.learning.unusual_sessions import score_against_baseline, rank_sessions
from veilframe.learning.value_kinds import ValueKinds
from veilframe.plans.shaping import create_local_df
from veilframe.streaming.statements import STATEMENT_SCHEMA


def compute_roc_auc(rows):
    ranks = pd.Series([row["score"] for row in rows]).rank()
    pos_ranks = [rank for rank, row in zip(ranks, rows) if row["review_label"] == 1]
    return (sum(pos_ranks) - len(pos_ranks) * (len(pos_ranks) + 1) / 2) / (
        len(pos_ranks) * (len(rows) - len(pos_ranks))
    )


@pytest.mark.parametrize("scale, floor", [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_held_out_tickets_meet_auc_threshold(spark, data_root, scale, floor):
    rows = collect_dicts(
        learning.learn_sensitive_tickets(spark, str(data_root / scale))
    )
    held_out = [row for row in rows if row["held_out"]]
    assert (
        0.15
        <= len(held_out) / sum(row["review_label"] in (0, 1) for row in rows)
        <= 0.25
    )
    assert compute_roc_auc(held_out) >= floor


def test_every_ticket_is_scored_by_its_text(spark, any_tables):
    tickets = {row["ticket_id"]: row for row in stored(any_tables, "support_tickets")}
    rows = collect_dicts(learning.learn_sensitive_tickets(spark, any_tables))
    scores_by_text = defaultdict(set)
    assert sorted(row["ticket_id"] for row in rows) == sorted(tickets)
    for row in rows:
        ticket = tickets[row["ticket_id"]]
        texts = (ticket["subject"] or "", ticket["body"] or "")
        scores_by_text[texts].add(row["score"])
        assert 0 <= row["score"] <= 1 and row["review_label"] == ticket["review_label"]
        assert row["rules_flag"] == any(model.redact(text) != text for text in texts)
        assert row["held_out"] is False or ticket["review_label"] in (0, 1)
    assert all(len(scores) == 1 for scores in scores_by_text.values())


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    def score_rows(rows):
        df = create_local_df(spark, rows, "id bigint, body string, label int")
        return (
            score_sensitivity(df, "id", ["body"], "label", str(tmp_path))
            .orderBy("id")
            .collect()
        )

    rows = sorted(
        (row["ticket_id"], row["body"], row["review_label"])
        for row in stored(data_dir, "support_tickets")
    )
    baseline = score_rows(rows)
    flipped = [
        (key, body, 1 - label if row.held_out else label)
        for (key, body, label), row in zip(rows, baseline)
    ]
    rescored = score_rows(flipped)
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in baseline], abs=1e-6
    )


def test_fit_converges_at_default_tolerance(spark, data_dir, tmp_path):
    tickets = spark.read.parquet(f"{data_dir}/support_tickets.parquet")
    default_df, precise_df = (
        score_sensitivity(
            tickets, "ticket_id", ["body"], "review_label", str(tmp_path), **options
        ).orderBy("ticket_id")
        for options in ({}, {"tolerance": 1e-8})
    )
    assert values(default_df.select("score")) == pytest.approx(
        values(precise_df.select("score")), abs=0.02
    )


def test_extract_terms_keeps_long_words(spark):
    words = ["krankenversicherungsnummer", "\N{CJK UNIFIED IDEOGRAPH-5B57}" * 40]
    assert (
        spark.range(1).select(extract_terms(lit(" ".join(words)))).first()[0][:2]
        == words
    )


@pytest.mark.parametrize("labels", [[None, 7], [1, 1], [0, None]])
def test_scoring_handles_insufficient_labels(spark, tmp_path, labels):
    rows = [(key, None, label) for key, label in enumerate(labels)]
    df = create_local_df(spark, rows, "id int, body string, label int")
    scores = values(
        score_sensitivity(df, "id", ["body"], "label", str(tmp_path)).select("score")
    )
    assert len(scores) == 2 and all(0 <= score <= 1 for score in scores)


def test_value_kind_predictions_are_accurate_and_consistent(spark, any_tables):
    cells = {
        (row["change_id"], name): row[name]
        for row in stored(any_tables, "customer_changes")
        for name in CUSTOMER_FIELDS
        if row[name] not in (None, "", "n/a")
    }
    rows = learning.learn_value_kinds(spark, any_tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(cells)
    assert sum(row.column_name == row.predicted_kind for row in rows) >= 0.9 * len(rows)
    assert len({(cells[row[:2]], row.predicted_kind) for row in rows}) == len(
        set(cells.values())
    )


def test_all_null_column_does_not_shift_class_labels(spark):
    # The email addresses are synthetic.
    train_df = create_local_df(
        spark,
        [(None, "ada@example.org", "12-34")] * 3,
        "blank string, mail string, code string",
    )
    test_df = create_local_df(spark, [("bob@example.net",), ("56-78",)], "value string")
    assert values(
        ValueKinds.learn(train_df, train_df.columns)
        .predict(test_df)
        .select("predicted_kind")
    ) == ["mail", "code"]


def test_probing_and_paging_rank_above_baseline_sessions(spark):
    # Synthetic sessions: read-mostly analysts, a write-only loader, one probing session and one paging session.
    rng = random.Random(6)
    sessions = {
        i: (f"analyst{i % 9}", rng.choices(["SELECT 1", "COMMIT"], [19, 1], k=20))
        for i in range(90)
    }
    sessions |= {
        i: ("loader", ["INSERT INTO t VALUES (1)"] * 30) for i in range(90, 110)
    }
    sessions[200] = (
        "analyst1",
        [f"SELECT {i}; DROP TABLE t" for i in range(15)] + ["SELECT 1"] * 5,
    )
    sessions[201] = (
        None,
        [
            f"SELECT * FROM t ORDER BY id LIMIT 100 OFFSET {100 * page}"
            for page in range(20)
        ],
    )
    statements = [
        (session, user, sql)
        for session, (user, texts) in sessions.items()
        for sql in texts
    ]
    rows = [
        (key, session, user, datetime(2025, 3, 1), sql, 1)
        for key, (session, user, sql) in enumerate(statements)
    ]
    with settings(spark, LARGE_TABLE_CONF):
        ranked = (
            rank_sessions(create_local_df(spark, rows, STATEMENT_SCHEMA))
            .orderBy("session_rank")
            .collect()
        )
    assert {(row.session_id, row.finding) for row in ranked[:2]} == {
        (200, "probing"),
        (201, "paging"),
    }
    assert not any(row.finding for row in ranked[2:])


def test_only_sequential_reads_count_as_paging(spark):
    def make_page_queries(*pages):
        return [f"SELECT * FROM t LIMIT 100 OFFSET {100 * page}" for page in pages]

    # Synthetic sessions, each paired with its expected number of page advances.
    sessions = [
        (make_page_queries(8, 9, 10, 11), 3),
        (
            make_page_queries(0, 1, 1, 2, 0, 3)
            + ["SELECT 1", None]
            + make_page_queries(4),
            4,
        ),
        (make_page_queries(5, 6, 7, 0, 1, 2, 3), 5),
        (make_page_queries(*range(900)), 899),
        (
            [
                f"select * from t where name>'{name}' order by name"
                + ";" * (name < "c")
                for name in "abcde"
            ],
            4,
        ),
        (make_page_queries(0, 1, 2), 0),
        (make_page_queries(4) * 9, 0),
        (make_page_queries(3, 7, 1, 5, 0, 6, 2, 4), 0),
        ([f"SELECT * FROM t{page} OFFSET {page}" for page in range(9)], 0),
        ([f"DELETE FROM t WHERE id > {page}" for page in range(9)], 0),
    ]
    statements = [
        (session, sql) for session, (texts, _) in enumerate(sessions) for sql in texts
    ]
    start = datetime(2025, 3, 1)
    second = timedelta(seconds=1)
    rows = [
        (-i, session, "agent", start + i * second, sql, 1)
        for i, (session, sql) in enumerate(statements)
    ]
    with settings(spark, LARGE_TABLE_CONF):
        scored = (
            score_against_baseline(create_local_df(spark, rows * 2, STATEMENT_SCHEMA))
            .orderBy("session_id")
            .collect()
        )
    assert [(row.statements, row.pages) for row in scored] == [
        (len(texts), pages) for texts, pages in sessions
    ]


def test_sessions_labelled_unusual_rank_first(spark, data_dir):
    labels = {
        row["session_id"]: row
        for row in stored(data_dir, "session_reviews")
        if row["review_label"] is not None
    }
    ranked = collect_dicts(
        rank_sessions(spark.read.parquet(f"{data_dir}/agent_statements.parquet"))
    )
    assert (
        compute_roc_auc(
            [
                row | labels[row["session_id"]]
                for row in ranked
                if row["session_id"] in labels
            ]
        )
        >= 0.85
    )


def test_every_session_is_ranked(spark, any_tables):
    ranked = (
        learning.learn_unusual_sessions(spark, any_tables)
        .orderBy("session_rank")
        .collect()
    )
    assert {row.session_id for row in ranked} == {
        row["session_id"] for row in stored(any_tables, "statement_log")
    }
    assert [row.session_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert ranked == sorted(ranked, key=lambda row: (-row.score, row.session_id))


def test_held_out_reviews_are_predicted_without_label_leakage(
    spark, data_dir, tmp_path
):
    rows = collect_dicts(
        learning.learn_reviewed_sessions(spark, data_dir).orderBy("session_id")
    )
    held_out = [row for row in rows if row["held_out"]]
    assert (
        0.15
        <= len(held_out) / sum(row["review_label"] is not None for row in rows)
        <= 0.25
    )
    assert compute_roc_auc(held_out) >= 0.9
    is_held_out = (
        col("session_id").isin([row["session_id"] for row in held_out]).cast("int")
    )
    reviews_df = read_table(spark, data_dir, "session_reviews")
    flipped_df = reviews_df.withColumn(
        "review_label", col("review_label").bitwiseXOR(is_held_out)
    )
    rescored_df = predict_reviews(
        read_text_table(spark, data_dir, "agent_statements"), flipped_df, str(tmp_path)
    )
    assert values(rescored_df.orderBy("session_id").select("score")) == pytest.approx(
        [row["score"] for row in rows]
    )


def test_every_agent_session_is_scored(spark, any_tables):
    labels = {
        row["session_id"]: row["review_label"]
        for row in stored(any_tables, "session_reviews")
    }
    session_ids = {row["session_id"] for row in stored(any_tables, "agent_statements")}
    rows = learning.learn_reviewed_sessions(spark, any_tables).collect()
    assert sorted(row.session_id for row in rows) == sorted(session_ids)
    assert all(
        0 <= row.score <= 1 and row.review_label == labels.get(row.session_id)
        for row in rows
    )


def test_scores_are_zero_without_positive_labels(spark, tmp_path):
    log_df = create_local_df(
        spark,
        [(key, key, None, datetime(2025, 3, 1), None, 1) for key in range(20)],
        STATEMENT_SCHEMA,
    )
    reviews_df = spark.range(30).selectExpr(
        "id AS session_id", "if(id = 3, 7, 0) AS review_label"
    )
    assert (
        values(
            predict_reviews(log_df, reviews_df.union(reviews_df), str(tmp_path)).select(
                "score"
            )
        )
        == [0] * 20
    )
