"""A quality classifier that learns from labels on whole documents which of their passages matter.

Passages are described and scored inside tasks, so scoring is a projection. Only the fit of the small network runs in
one process, on the passages of a bounded sample of labelled documents.

Every passage of a text is scored, however long the text is. Repeated rows get equal scores and all stay or all go. An
empty table gives an empty result. Columns other than the named ones play no part and pass a filter unchanged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from veilframe.functions.quoting import column, unique_column_name
from veilframe.llm.attention import Network, fit, forward, sigmoid
from veilframe.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    map_texts,
)
from veilframe.llm.passages import PASSAGE_DTYPE, extract_passage_features
from veilframe.plans.shaping import evaluate_once, top_rows
from veilframe.plans.workspace import materialize

MIN_SCORE = 0.3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = 5000,
    max_passages: int = 60_000,
    max_document_passages: int = 3000,
    seed: int = 0,
    tolerance: float = 0.002,
) -> Network:
    """Fit on whole labelled documents, drawn by a hash of the key: ``max_documents`` and ``max_passages`` at most.

    A document of more than ``max_document_passages`` would crowd out the others, and is scored but not learned from.
    Labels are 0 or 1. Rows with a null key or label are ignored, several labels of a key are averaged, and repeated
    documents count once. Without any labelled document, the model scores every text one half.
    """
    texts = documents.select(column(key), column(text)).toDF("key", "text")
    marks = (
        labels.select(column(key), column(label).cast("double"))
        .toDF("key", "label")
        .dropna()
    )
    marks = marks.groupBy("key").agg(avg("label").alias("label"))
    marks = marks.join(texts.select("key").distinct(), "key", "left_semi")
    sample = top_rows(marks.orderBy(xxhash64("key", lit(seed)), "key"), max_documents)

    def describe(chunk: pa.Array) -> pa.Array:
        passages, sizes = extract_passage_features(chunk)
        return to_binary_array(passages, sizes_to_offsets(sizes))

    draw = xxhash64("key", "text", lit(seed)).alias("draw")
    bag = map_texts(col("text"), describe, "binary").alias("bag")
    bags = materialize(
        texts.join(broadcast(sample), "key").select(draw, "label", bag),
        "labelled-passages",
    )
    bag_sizes = (
        bags.select("draw", octet_length("bag") / PASSAGE_DTYPE.itemsize)
        .distinct()
        .orderBy("draw")
    )

    room, chosen = max_passages, []
    for drawn, size in bag_sizes.take(max_documents):
        if size <= min(room, max_document_passages):
            room -= size
            chosen.append(f"{drawn}L")
    rows = (
        bags.filter(f"draw IN ({', '.join(chosen) or 'NULL'})")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    data, bounds = flatten_bytes(rows["bag"].combine_chunks())
    return fit(
        data.view(PASSAGE_DTYPE),
        np.diff(bounds) // PASSAGE_DTYPE.itemsize,
        rows["label"].to_numpy(),
        seed,
        tolerance,
    )


def assess_quality(text: Column, model: Network) -> Column:
    """``struct<score, attention>``: how likely the whole text is to be labelled 1, and the weight of each passage.

    A text that is null or has no words is one empty passage, and gets the score that the model gives to that.
    """

    def assess(texts: pa.Array) -> pa.Array:
        passages, sizes = extract_passage_features(texts)
        found = forward(model, passages, sizes)
        attention = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), found.weights.astype(np.float32)
        )
        # Matrix products round differently in batches of different sizes; equal texts must still score alike.
        return pa.StructArray.from_arrays(
            [sigmoid(found.logits).round(9), attention], ["score", "attention"]
        )

    return map_texts(text, assess, "score double, attention array<float>")


def filter_by_quality(
    documents: DataFrame,
    model: Network,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """The rows whose text scores ``min_score`` or more."""
    name = unique_column_name("_quality", documents)
    scored = evaluate_once(
        documents, **{name: assess_quality(column(text), model)["score"]}
    )
    return scored.filter(col(name) >= min_score).drop(name)
