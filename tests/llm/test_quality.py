"""Tests for the quality classifier: features, gradients and training on document-level labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
)
from tests.support import physical_plan, values
from veilframe.llm import quality
from veilframe.llm.attention import (
    Network,
    fit,
    forward,
    loss_and_gradient,
    init_network,
)
from veilframe.llm.passages import PASSAGE_WORDS, extract_passage_features
from veilframe.llm.quality import assess_quality, filter_by_quality, train_quality_model
from veilframe.llm.saved_models import load_quality_model, save_quality_model
from veilframe.plans.shaping import create_local_df


def text_of(seed, junk_at=None):
    """Generate a text of eight passages, corrupting the one at index ``junk_at`` if given."""
    passages = [prose(8 * seed + index, PASSAGE_WORDS) for index in range(8)]
    return " ".join(
        text.replace(" ", "### ") if index == junk_at else text
        for index, text in enumerate(passages)
    )


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def collect_assessments(spark, texts, model):
    return values(
        make_documents_df(spark, texts).select(assess_quality(col("text"), model))
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [text_of(seed, None if seed % 2 else seed // 2 % 8) for seed in range(120)]
    labels = [(seed, seed % 2) for seed in range(120)] + [
        (None, 1),
        (120, None),
        (1, 1),
        (999, 0),
    ]
    documents = with_extra_columns(
        make_documents_df(spark, [*texts, None]), "label", "key", "bag", "quality"
    )
    return train_quality_model(
        documents.union(documents.limit(3)), make_labels_df(spark, labels)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*[rng.normal(0, 0.2, param.shape) for param in init_network(rng)])
    passages, sizes = extract_passage_features(
        pa.array([prose(size, size * PASSAGE_WORDS) for size in (1, 5, 3)])
    )
    batch = passages, sizes, np.array([1.0, 0.0, 1.0])
    loss, gradient = loss_and_gradient(network, *batch)
    for name, param in network._asdict().items():
        perturbation = 1e-7 * rng.normal(size=param.shape)
        loss_delta = (
            loss_and_gradient(network._replace(**{name: param + perturbation}), *batch)[
                0
            ]
            - loss
        )
        assert loss_delta == pytest.approx(
            (getattr(gradient, name) * perturbation).sum(), rel=1e-3
        )


def test_passage_features_cover_each_text_independently_of_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        prose(1, 49),
        prose(1, 49),
        "so so so so",
    ]
    passages, sizes = extract_passage_features(pa.array(texts))
    assert sizes.tolist() == [1] * 9 + [2, 2, 1]
    assert np.array_equal(
        passages,
        np.concatenate(
            [extract_passage_features(pa.array([text]))[0] for text in texts]
        ),
    )
    assert not passages["shape"][0].any()
    assert np.count_nonzero(passages["words"][[0, 9, 10, 13]], axis=1).tolist() == [
        0,
        24,
        25,
        4,
    ]
    assert passages["shape"][-1, -4:] ** 2 == pytest.approx(
        [3 / 4, 3 / 4, 2 / 4, 4 / PASSAGE_WORDS]
    )


def test_learns_label_determined_by_single_word():
    labels = np.arange(3000) % 2
    texts = [
        f"{prose(seed, 60)} {['morita', 'tarimo'][seed % 2]} {prose(-seed, 30)}"
        for seed in range(3000)
    ]
    model = fit(
        *extract_passage_features(pa.array(texts[200:])),
        labels[200:],
        seed=0,
        tolerance=0.002,
    )
    assert (
        (forward(model, *extract_passage_features(pa.array(texts[:200]))).logits > 0)
        == labels[:200]
    ).mean() > 0.98


def test_attention_peaks_on_corrupted_passage(spark, model):
    clean, *corrupted = collect_assessments(
        spark, [text_of(500, index) for index in (None, 0, 3, 7)], model
    )
    assert clean.score > 0.9 and all(row.score < 0.1 for row in corrupted)
    assert [np.argmax(row.attention) for row in corrupted] == [0, 3, 7]


def test_scores_edge_case_texts(spark, model):
    assessments = collect_assessments(
        spark, [*EDGE_CASE_TEXTS, LONG_TEXT, EDGE_CASE_TEXTS[4]], model
    )
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-4)
        for row in assessments
    )
    assert (
        assessments[0] == assessments[1]
        and assessments[4].score == assessments[-1].score
    )
    assert len(assessments[-2].attention) == -(-130_000 // PASSAGE_WORDS)


def test_model_trained_without_labels_scores_one_half(spark):
    model = train_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert [
        row.score for row in collect_assessments(spark, ["a text", None], model)
    ] == [0.5, 0.5]


@pytest.mark.parametrize(
    "bounds, fitted",
    [
        ({"max_documents": 7}, 7),
        ({"max_passages": 43}, 5),
        ({"max_document_passages": 7}, 0),
    ],
)
def test_training_uses_bounded_sample_of_whole_documents(
    spark, monkeypatch, bounds, fitted
):
    monkeypatch.setattr(quality, "fit", lambda passages, sizes, *_: sizes.tolist())
    documents = make_documents_df(spark, map(text_of, range(30)))
    labels = make_labels_df(spark, [(key, 1) for key in range(90)])
    assert train_quality_model(documents, labels, **bounds) == [8] * fitted


def test_filter_preserves_passing_rows_and_columns(spark, model):
    texts = [text_of(600), text_of(600), text_of(601, 5)]
    documents = with_extra_columns(make_documents_df(spark, texts), "_quality", "score")
    filtered_df = filter_by_quality(documents, model)
    assert filtered_df.collect() == documents.collect()[:2]
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_streaming_filter_with_saved_model_matches_batch(spark, model, tmp_path):
    save_quality_model(spark, model, f"{tmp_path}/model")
    loaded = load_quality_model(spark, f"{tmp_path}/model")
    assert all(map(np.array_equal, loaded, model))
    documents = make_documents_df(
        spark, [text_of(500), text_of(501, 3), *EDGE_CASE_TEXTS]
    )
    documents.write.parquet(f"{tmp_path}/arrived")
    filtered_df = filter_by_quality(
        spark.readStream.schema(documents.schema).parquet(f"{tmp_path}/arrived"), loaded
    )
    writer = filtered_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/kept").awaitTermination()
    assert (
        sorted(values(spark.read.parquet(f"{tmp_path}/kept")))
        == values(filter_by_quality(documents, model))
        != []
    )
