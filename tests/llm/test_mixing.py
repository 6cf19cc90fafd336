"""Tests for mixing to target weights against hand-computed budgets and a sort-based reference sampler."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.support import with_extra_columns
from tests.support import LARGE_TABLE_CONF, physical_plan, settings
from veilframe.llm.mixing import OTHERS, Mixture, Share, allocate_budget
from veilframe.plans.shaping import create_local_df

MIXTURE_TREE = {
    "web": Share(
        3, {"en": Share(1, {"big": Share(1), "small": Share(1)}), OTHERS: Share(1)}
    ),
    "books": Share(1),
    "muted": Share(0),
}
BIG = ("web", "en", "big")
SMALL = ("web", "en", "small")
FOREIGN = ("web", OTHERS)
BOOKS = ("books",)
LEVELS = ["domain", "lang", "source"]
SCHEMA = "doc_id long, domain string, lang string, source string, n long"


@pytest.mark.parametrize(
    "capacities, expected",
    [
        ((999, 999, 999, 999), (150, 150, 300, 200)),
        ((999, 50, 999, 999), (250, 50, 300, 200)),
        ((200, 50, 999, 999), (200, 50, 350, 200)),
        ((200, 50, 100, 999), (200, 50, 100, 450)),
        ((200, 50, 100, 0), (200, 50, 100, 0)),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    capacities, expected
):
    leaves = (BIG, SMALL, FOREIGN, BOOKS)
    assert allocate_budget(
        Share(1, MIXTURE_TREE), 800, dict(zip(leaves, capacities))
    ) == dict(zip(leaves, expected))


def reference_shuffle_key(doc_id, seed, epoch):
    state = 42
    for value in (xxhash.xxh64_intdigest(str(doc_id).encode(), 42), seed, epoch):
        state = xxhash.xxh64_intdigest(value.to_bytes(8, "little"), state)
    return state


@pytest.mark.parametrize("max_epochs, seed", [(1, 0), (3, 7)])
def test_each_leaf_is_sampled_in_shuffle_order_up_to_its_token_budget(
    spark, max_epochs, seed
):
    rng = random.Random(seed)
    level_values = {
        BIG: BIG,
        SMALL: SMALL,
        FOREIGN: ("web", None, "big"),
        BOOKS: ("books", "en", None),
    }
    leaf_paths = rng.choices(list(level_values), [80, 1, 14, 5], k=20_000)
    rows = [
        (doc_id, *level_values[path], rng.randint(1, 900))
        for doc_id, path in enumerate(leaf_paths)
    ]
    mixture = Mixture(MIXTURE_TREE, LEVELS, max_epochs=max_epochs, seed=seed)
    documents = create_local_df(spark, rows, SCHEMA)
    with settings(spark, LARGE_TABLE_CONF):
        plan = mixture.plan(documents, col("n"), total_tokens=5_000_001)
        sampled_df = mixture.draw(documents, plan)
    assert sum(
        leaf.budget for leaf in plan
    ) == 5_000_001 and "Exchange" not in physical_plan(sampled_df)

    expected = []
    for leaf in plan:
        remaining_budget = leaf.budget
        for epoch in range(max_epochs):
            for doc_id in sorted(
                (doc_id for doc_id, path in enumerate(leaf_paths) if path == leaf.path),
                key=lambda doc_id: reference_shuffle_key(doc_id, seed, epoch),
            ):
                expected += [(doc_id, epoch)] * (
                    2 * remaining_budget >= rows[doc_id][-1]
                )
                remaining_budget -= rows[doc_id][-1]
    assert sorted(sampled_df.select("doc_id", "epoch").collect()) == sorted(expected)


def test_edge_case_rows(spark):
    eligible_rows = [(1, "books", None, None, 10**12)] * 2 + [
        (None, "web", None, None, None),
        (2, "web", "xx", None, 5),
    ]
    excluded_rows = [
        (3, None, "en", "big", 5),
        (4, "muted", "en", "big", 5),
        (5, "web", "en", "odd", 5),
        (6, *SMALL, 0),
    ]
    documents = with_extra_columns(
        create_local_df(spark, eligible_rows + excluded_rows, SCHEMA),
        "leaf",
        "tokens",
        "epoch",
    )
    mixture = Mixture(MIXTURE_TREE, LEVELS, max_epochs=2)
    sampled_rows = mixture.draw(
        documents, mixture.plan(documents, col("n"), corpus_share=9)
    ).collect()
    assert Counter((row[:5], row.epoch, row.leaf) for row in sampled_rows) == Counter(
        (row, epoch, "mine") for row in eligible_rows for epoch in (0, 1)
    )
    assert (
        mixture.draw(
            documents, mixture.plan(documents, col("n"), total_tokens=0)
        ).collect()
        == []
    )
    assert (
        mixture.draw(
            documents.limit(0), mixture.plan(documents.limit(0), col("n"))
        ).collect()
        == []
    )


def test_rejects_invalid_mixture_trees(spark):
    with pytest.raises(ValueError, match="negative"):
        Mixture({"web": Share(-1)}, LEVELS)
    with pytest.raises(ValueError, match="level"):
        Mixture(MIXTURE_TREE, LEVELS[:2])
