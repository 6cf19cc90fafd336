"""Tests for language identification against a reference PPM coder and on unseen texts."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
)
from tests.support import physical_plan, values
from veilframe.llm.language_id import (
    filter_by_language,
    predict_language,
    train_language_model,
)
from veilframe.llm.saved_models import load_language_model, save_language_model
from veilframe.plans.shaping import create_local_df

# Two synthetic languages.
SYLLABLES = {"aa": "ta ri mon el su", "bb": "ört za qué ni lo"}
TRAINING_ROWS = [
    (prose(seed, 80, syllables), lang)
    for seed in range(4)
    for lang, syllables in SYLLABLES.items()
]
TRAINING_ROWS += [
    TRAINING_ROWS[0],
    (None, "aa"),
    ("", "bb"),
    ("123", "cc"),
    ("never learned", None),
]


def train(spark, rows, **options):
    documents = with_extra_columns(
        create_local_df(spark, rows, "text string, lang string"), "language", "n"
    )
    return train_language_model(documents, **options)


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, TRAINING_ROWS)


def collect_predictions(spark, texts, model):
    return values(
        make_documents_df(spark, texts).select(predict_language(col("text"), model))
    )


def count_byte_ngrams(text, order):
    data = bytes(order) + b"".join(
        word + b" " for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    return Counter((data[i - order : i], data[i]) for i in range(order, len(data)))


def reference_code_length(text, language, order=3):
    context_counts = defaultdict(Counter)
    for sample in (
        sample for sample, lang in TRAINING_ROWS if sample and lang == language
    ):
        for (context, byte), count in count_byte_ngrams(sample, order).items():
            for start in range(order + 1):
                context_counts[context[start:]][byte] += count
    total_bits = 0
    for (context, byte), occurrences in count_byte_ngrams(text, order).items():
        probability, excluded = 1, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            denominator = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            probability *= (counts[byte] or len(counts)) / denominator
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            probability /= 256 - len(excluded)
        total_bits -= occurrences * math.log2(probability)
    return total_bits


def test_code_lengths_match_reference(spark, model):
    texts = [
        "Ta-ri, MON!",
        "örtza ni",
        "el lo",
        "q",
        EDGE_CASE_TEXTS[6],
        prose(9, 40, SYLLABLES["bb"]),
    ]
    texts.append(
        prose(1, 20, SYLLABLES["aa"]) * 100 + prose(2, 20, SYLLABLES["bb"]) * 9000
    )
    for text, prediction in zip(
        texts, collect_predictions(spark, texts, model), strict=True
    ):
        bits = {lang: reference_code_length(text, lang) for lang in SYLLABLES}
        best_lang = min(bits, key=bits.get)
        assert prediction.language == best_lang
        assert prediction.bits_per_byte == pytest.approx(
            bits[best_lang] / count_byte_ngrams(text, 3).total(), abs=1e-6
        )
        assert prediction.score == pytest.approx(
            1 / sum(2 ** (bits[best_lang] - length) for length in bits.values())
        )


@pytest.mark.parametrize("order, max_nodes", [(0, 1000), (3, 150), (6, 100_000)])
def test_probabilities_sum_to_one_in_every_context(spark, order, max_nodes):
    trees = train(spark, TRAINING_ROWS, order=order, max_nodes=max_nodes).trees
    assert sum(len(tree.nodes) for tree in trees.values()) <= max_nodes
    for context in (b"tarimo", b"elsu t", b"zzzzzm", b"zzzzzz"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert np.exp2(-trees["aa"].bits(ngrams, order)).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        collect_predictions(spark, [None, "", " \n", "12 -- 34", "€ 🙁"], model)
        == [("und", 0, None)] * 5
    )
    assert collect_predictions(spark, [], model) == []


def test_ties_and_empty_training_set(spark):
    assert collect_predictions(
        spark, ["same"], train(spark, [("same", "y"), ("same", "x")])
    )[0][:2] == ("x", 0.5)
    assert collect_predictions(spark, ["word"], train(spark, [])) == [("und", 0, None)]


def test_filter_returns_matching_rows_unchanged(spark, model):
    texts = [prose(7, 30, SYLLABLES["aa"])] * 2 + [
        prose(7, 30, SYLLABLES["bb"]),
        "完全不同的文字",
        "123",
        None,
    ]
    documents = with_extra_columns(
        make_documents_df(spark, texts), "_language", "_once__language_", "score"
    )
    filtered_df = filter_by_language(documents, model)
    assert filtered_df.collect() == documents.collect()[:3]
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert values(filter_by_language(documents, model, ["bb"])) == [2]


def test_model_save_load_round_trip(spark, model, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(7, 30, syllables) for syllables in SYLLABLES.values()),
    ]
    save_language_model(spark, model, f"{tmp_path}/full")
    assert collect_predictions(
        spark, texts, load_language_model(spark, f"{tmp_path}/full")
    ) == collect_predictions(spark, texts, model)
    save_language_model(spark, model._replace(trees={}), f"{tmp_path}/empty")
    assert load_language_model(spark, f"{tmp_path}/empty") == ({}, model.order)
