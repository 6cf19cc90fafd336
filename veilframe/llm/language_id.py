"""Language identification: predict the language whose context tree encodes a text in the fewest bits.

Training counts byte contexts over all input rows and shuffles only the counts. Prediction is a projection.

Long texts are encoded in full, in bounded windows. Duplicate rows get the same prediction and are kept or dropped
together. Empty input produces an empty result. Columns other than the specified ones are ignored and pass through
filtering unchanged.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode

from veilframe.functions.quoting import column, unique_column_name
from veilframe.llm.batches import chunks, map_texts, to_valid_utf8
from veilframe.llm.context_trees import (
    MAX_ORDER,
    ContextTree,
    code_lengths,
    count_ngrams,
)
from veilframe.plans.shaping import evaluate_once, create_local_df
from veilframe.plans.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_NUM_COUNT_BUCKETS = 63  # A count's bit length is between 1 and 63


class LanguageModel(NamedTuple):
    """One context tree per language, and the maximum context length."""

    trees: dict[str, ContextTree]
    order: int


def train_language_model(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    order: int = 3,
    max_nodes: int = 2_000_000,
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes over the full text of every labeled document.

    The model is sent to every task, so it is capped at ``max_nodes`` nodes, split evenly across languages. A tree over
    its limit has its rarest nodes pruned and backs off to shorter contexts instead. Every duplicate row is counted.
    Texts without letters are ignored, and input with no usable rows produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["language"].unique():
                for texts in chunks(
                    batch["text"].filter(pc.equal(batch["language"], lang))
                ):
                    for ngrams, counts in count_ngrams(texts, order):
                        yield pa.record_batch(
                            {
                                "language": pa.repeat(lang, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

    examples = documents.select(
        column(language).cast("string"), to_valid_utf8(column(text))
    ).toDF("language", "text")
    ngrams = examples.filter("language IS NOT NULL").mapInArrow(
        count_by_language, "language string, gram long, n long"
    )
    suffixes = array(
        *[
            col("gram") % (1 << 8 * length) + (1 << 8 * length)
            for length in range(1, order + 2)
        ]
    )
    nodes = (
        ngrams.groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("node", explode(suffixes))
    )
    node_counts = materialize(
        nodes.groupBy("language", "node").agg(F.sum("n").alias("n")), "context-counts"
    )

    pruned_counts = _prune_rare_nodes(node_counts, max_nodes).toArrow()
    trees = {}
    for lang in sorted(pruned_counts["language"].unique().to_pylist()):
        lang_counts = pruned_counts.filter(pc.equal(pruned_counts["language"], lang))
        trees[lang] = ContextTree.from_counts(
            lang_counts["node"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModel(trees, order)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Predict the language of the full text, as ``struct<language, score, bits_per_byte>``.

    ``score`` is the posterior probability under a uniform prior over the model's languages. Ties are broken
    alphabetically. A text that is null or has no letters gets ``und`` with score 0 and null ``bits_per_byte``, as does
    every text if the model has no languages.
    """
    labels = [*model.trees, UNDETERMINED]
    trees = list(model.trees.values())
    order = model.order

    def predict(texts: pa.Array) -> pa.Array:
        bits, sizes = code_lengths(texts, trees, order)
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(trees)
        label_indices = np.full(len(texts), len(trees))
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if is_scorable.any():
            bits = bits[is_scorable]
            label_indices[is_scorable], min_bits = bits.argmin(axis=1), bits.min(axis=1)
            scores[is_scorable], bits_per_byte[is_scorable] = (
                1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                min_bits / sizes[is_scorable],
            )
        fields = [
            pa.array(labels).take(label_indices),
            pa.array(scores),
            pa.array(bits_per_byte, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            fields, ["language", "score", "bits_per_byte"]
        )

    return map_texts(
        text, predict, "language string, score double, bits_per_byte double"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages``, which defaults to all of the model's languages.

    Texts that are undetermined or score below ``min_score`` are dropped. So are texts that exceed ``max_bits_per_byte``
    even with the best tree: these are in none of the model's languages, regardless of their score.
    """
    prediction_col = unique_column_name("_language", documents)
    prediction = col(prediction_col)
    is_allowed = prediction["language"].isin(
        list(model.trees if languages is None else languages)
    )
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return (
        evaluate_once(
            documents, **{prediction_col: predict_language(column(text), model)}
        )
        .filter(is_allowed & is_confident)
        .drop(prediction_col)
    )


def _prune_rare_nodes(node_counts: DataFrame, max_nodes: int) -> DataFrame:
    """Prune each language at the lowest power-of-two count threshold that fits its share of ``max_nodes``."""
    histogram = (
        node_counts.groupBy("language", F.length(F.bin("n")))
        .count()
        .take(MAX_LANGUAGES * _NUM_COUNT_BUCKETS + 1)
    )
    languages = {row["language"] for row in histogram}
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The language column has more than {MAX_LANGUAGES} distinct values"
        )
    cumulative_nodes, min_counts = Counter(), {}
    for lang, bit_length, num_nodes in sorted(histogram, reverse=True):
        cumulative_nodes[lang] += num_nodes
        if cumulative_nodes[lang] * len(languages) <= max_nodes:
            min_counts[lang] = 1 << bit_length - 1
    thresholds = create_local_df(
        node_counts.sparkSession, min_counts.items(), "language string, least long"
    )
    return (
        node_counts.join(broadcast(thresholds), "language")
        .filter("n >= least")
        .drop("least")
    )
