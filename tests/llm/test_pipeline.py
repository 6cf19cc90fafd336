"""Tests for the corpus pipeline stages, run in sequence and in isolation."""

import pytest

import corpus_pipeline
from tests.llm.support import with_extra_columns
from tests.support import collect_dicts, stored
from veilframe.plans.shaping import create_local_df
from veilframe.plans.workspace import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    high_quality_ids = {
        row["doc_id"] for row in stored(data_dir, "labels") if row["quality"] == 1
    }
    clean_rows = [
        row
        for row in stored(data_dir, "documents")
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 1500
    ]
    clean_rows = list({row["text"][-300:]: row for row in clean_rows}.values())
    text = clean_rows[0]["text"]
    # Inject synthetic corrupted, unknown-language and duplicate texts.
    injected_texts = {
        -1: text.replace(" ", "### "),
        -2: None,
        -3: "",
        -4: "完全不同的文字",
    }
    injected_texts |= {10**6: text, 10**6 + 1: text + " "}
    rows = [tuple(row.values()) for row in [*clean_rows, clean_rows[1]]] + list(
        injected_texts.items()
    )
    docs = with_extra_columns(
        create_local_df(spark, rows, SCHEMA), "epoch", "score", "fingerprint"
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        ids_by_stage[name] = sorted(row["doc_id"] for row in collect_dicts(docs))

    clean_ids = sorted(row["doc_id"] for row in clean_rows)
    assert -1 not in ids_by_stage["quality_classifier"]
    assert ids_by_stage["language_id"] == sorted(
        [*clean_ids, clean_rows[1]["doc_id"], 10**6, 10**6 + 1]
    )
    assert ids_by_stage["simhash_near_dedup"] == clean_ids
    assert set(ids_by_stage["mix_sources"]) < set(clean_ids) and len(
        ids_by_stage["mix_sources"]
    ) > 0.6 * len(clean_ids)
    assert sorted(set(ids_by_stage["packing"])) == ids_by_stage["mix_sources"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, data_root, name, stage):
    sf_dir = str(data_root / "sf0.001")
    high_quality_ids = {
        row["doc_id"] for row in stored(sf_dir, "labels") if row["quality"] == 1
    }
    texts = [
        row["text"]
        for row in stored(sf_dir, "documents")
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    ]
    rows = [
        (None, texts[0]),
        (1, None),
        (2, ""),
        *[(3, texts[1], "en", "src10")] * 2,
        (4, "\n".join(texts) * 9, "en"),
    ]
    docs = with_extra_columns(
        create_local_df(spark, rows, SCHEMA),
        "_quality",
        "_language",
        "_identity",
        "epoch",
        "start",
    )
    result = stage(spark, docs, sf_dir).collect()
    output_ids = [row.doc_id for row in result if name != "packing" or row.start == 0]
    assert name == "packing" or set(result) <= set(docs.collect())
    assert (output_ids.count(None), output_ids.count(3), output_ids.count(4)) == (
        1,
        1 if name == "simhash_near_dedup" else 2,
        1,
    )
    expected_blank_ids = {"language_id": [], "simhash_near_dedup": [1]}.get(
        name, [1, 2] if 1 in output_ids else []
    )
    assert (
        sorted(doc_id for doc_id in output_ids if doc_id in (1, 2))
        == expected_blank_ids
    )


def test_empty_corpus_produces_no_sequences(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
