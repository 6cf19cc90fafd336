"""Tests for the built-in corpus jobs on standard tables, tables with nulls, and empty tables."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import distance, reference_connected_components
from tests.llm.test_tokenizer import reference_token_ids
from tests.support import assert_same_rows, collect_dicts, run_sql, stored
from veilframe.llm import jobs, jobs_sql
from veilframe.llm.tokenizer import Tokenizer


def join_job_output(job, spark, sf_dir):
    """Join the job output to the documents on ``doc_id``, asserting exactly one output row per document."""
    documents = {row["doc_id"]: row for row in stored(sf_dir, "documents")}
    rows = collect_dicts(job(spark, sf_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(documents)
    return [documents[row["doc_id"]] | row for row in rows]


def get_fold(row, num_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.filter_urls, jobs_sql.URL_VERDICTS),
        (jobs.group_similar_embeddings, jobs_sql.SIMILAR_EMBEDDINGS),
    ],
    ids=["urls", "embeddings"],
)
def test_job_matches_sql(spark, any_tables, job, sql):
    assert_same_rows(collect_dicts(job(spark, any_tables)), run_sql(sql, any_tables))


def test_language_id_held_out_accuracy(spark, any_tables):
    rows = join_job_output(jobs.identify_languages, spark, any_tables)
    assert all(
        row["held_out"] == (get_fold(row, 3) == 1) and 0 <= row["score"] <= 1
        for row in rows
    )
    assert all((row["lang_pred"] == "und") == (row["text"] is None) for row in rows)
    is_correct = [
        row["lang_pred"] == row["lang"]
        for row in rows
        if row["held_out"] and row["text"] and row["lang"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_classifier_held_out_accuracy(spark, any_tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in stored(any_tables, "labels")
        if row["quality"] is not None
    }
    rows = join_job_output(jobs.score_quality, spark, any_tables)
    assert all(
        row["held_out"] == (get_fold(row, 5) == 0)
        and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    eval_rows = [
        row
        for row in rows
        if row["held_out"] and row["text"] and row["doc_id"] in labels
    ]
    assert sum(
        row["predicted"] == labels[row["doc_id"]] for row in eval_rows
    ) >= 0.95 * len(eval_rows)


def test_near_duplicate_groups(spark, any_tables):
    rows = join_job_output(jobs.group_near_duplicates, spark, any_tables)
    fingerprints = {row["doc_id"]: int(row["fingerprint"], 16) for row in rows}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert {
        row["doc_id"]: row["component_id"] for row in rows
    } == reference_connected_components(fingerprints, edges)


def test_shard_manifest(spark, any_tables):
    for row in join_job_output(jobs.shard_documents, spark, any_tables):
        text_bytes = (row["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            "key",
        )
        assert 0 <= row["shard"] < 24 and row["grown_shard"] in (row["shard"], 24)


def test_source_mix_matches_domain_weights(spark, any_tables):
    rows = collect_dicts(jobs.mix_sources(spark, any_tables))
    token_counts = Counter()
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
    for row in rows:
        token_counts[row["domain"]] += row["n_tokens"]
    percentages = {
        domain: 100 * count / token_counts.total()
        for domain, count in token_counts.items()
    }
    assert percentages == (
        pytest.approx(jobs.DOMAIN_WEIGHTS, abs=2)
        if stored(any_tables, "documents")
        else {}
    )


def test_token_counts(spark, any_tables):
    rows = join_job_output(jobs.count_tokens, spark, any_tables)
    expected = reference_token_ids(
        Tokenizer.load(jobs.COUNTING_TOKENIZER), [row["text"] or "" for row in rows]
    )
    assert [(row["n_tokens"], row["over_limit"]) for row in rows] == [
        (len(ids), len(ids) > 2048) for ids in expected
    ]


def test_packed_documents(spark, any_tables):
    texts = {
        row["doc_id"]: row["text"] or "" for row in stored(any_tables, "documents")
    }
    encoded = reference_token_ids(
        Tokenizer.load(jobs.TRAINING_TOKENIZER), texts.values()
    )
    token_ids = {
        doc_id: np.array([*ids, 0], "<u4") for doc_id, ids in zip(texts, encoded)
    }
    pieces = jobs.pack_documents(spark, any_tables).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length].tobytes())
        for row in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row.length for row in pieces)
        == total_tokens
        >= 0.98 * 1024 * len({row.sequence_id for row in pieces})
    )
