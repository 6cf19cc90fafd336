"""Sample a corpus to match a tree of target weights, such as domain, then language, then source.

A token budget is allocated top-down in proportion to the weights. A node's shortfall is redistributed to its siblings
first, and only their combined shortfall goes to the siblings of its parent. Each leaf then samples its documents epoch
by epoch, in a different seeded order each time, until its budget is exhausted.

Only token counts are materialized and aggregated. The documents themselves are filtered without a join or a sort.

A null or empty text has no tokens, and is sampled if its hash falls within its leaf's cutoff. Long texts are sampled in
full or not at all. Empty input produces an empty result. An existing ``epoch`` column is overwritten.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from veilframe.functions.quoting import column
from veilframe.plans.shaping import create_local_df
from veilframe.plans.workspace import materialize

OTHERS = "*"
_SAMPLE_HASH_BITS = 56
_DIGIT_BITS = 8

Path = tuple[str, ...]


class Share(NamedTuple):
    """A tree node: its weight relative to its siblings, and its children keyed by the next level's column value.

    A node without ``parts`` is a leaf. The ``OTHERS`` child matches nulls and any value not matched by a sibling.
    """

    weight: float
    parts: Mapping[str, "Share"] = {}


class LeafPlan(NamedTuple):
    """A leaf's token count, its token budget, and the inclusive hash cutoff of its partial epoch (-1 if none)."""

    path: Path
    tokens: int
    budget: int
    last_draw: int = -1

    @property
    def whole_epochs(self) -> int:
        return self.budget // max(self.tokens, 1)


class Mixture:
    """A data mixture defined by a weight tree, a column for each tree level, and a maximum number of epochs.

    Rows that match no leaf, or whose leaf has no tokens or zero weight, are never sampled. Rows with the same key,
    including null, share a sampling hash in every epoch and are sampled together. Only a few numbers per leaf are
    collected to the driver.
    """

    def __init__(
        self,
        weights: Mapping[str, Share],
        levels: Sequence[Column | str],
        key: str = "doc_id",
        max_epochs: int = 1,
        seed: int = 0,
    ):
        self._root = Share(1, weights)
        self._max_epochs = max_epochs
        self._seed = seed
        self._paths = _leaf_paths(self._root)
        if max_epochs < 1 or max(map(len, self._paths)) > len(levels):
            raise ValueError(
                "A mixture needs at least one epoch, and a column for each level of its tree"
            )
        self._levels = [
            (column(level) if isinstance(level, str) else level).cast("string")
            for level in levels
        ]
        self._leaf = self._leaf_number(self._root, ())
        self._identity = xxhash64(column(key).cast("string"))

    def plan(
        self,
        documents: DataFrame,
        num_tokens: Column,
        total_tokens: int | None = None,
        corpus_share: float = 1.0,
    ) -> list[LeafPlan]:
        """Allocate ``total_tokens`` across the leaves and compute each leaf's sampling cutoff.

        ``total_tokens`` defaults to ``corpus_share`` of the tokens in all leaves. ``num_tokens`` is evaluated once per
        row; null and negative counts are treated as 0. Documents are never split: the one that crosses a leaf's budget
        is sampled if at least half of it fits. The budget is capped at the available tokens.
        """
        token_counts = documents.select(
            self._leaf, self._identity, greatest(num_tokens.cast("long"), lit(0))
        )
        token_counts = materialize(
            token_counts.toDF("leaf", "identity", "tokens"), "token-ledger"
        ).filter("leaf IS NOT NULL")
        tokens_by_leaf = dict(token_counts.groupBy("leaf").sum("tokens").collect())
        tokens_by_path = {
            path: tokens_by_leaf.get(leaf_id, 0)
            for leaf_id, path in enumerate(self._paths)
        }
        total_budget = (
            round(corpus_share * sum(tokens_by_path.values()))
            if total_tokens is None
            else total_tokens
        )
        budgets = allocate_budget(
            self._root,
            total_budget,
            {path: count * self._max_epochs for path, count in tokens_by_path.items()},
        )
        leaves = [
            LeafPlan(path, tokens_by_path[path], budgets.get(path, 0))
            for path in self._paths
        ]
        cutoffs = self._last_draws(token_counts, leaves)
        return [
            leaf._replace(last_draw=cutoffs.get(leaf_id, -1))
            for leaf_id, leaf in enumerate(leaves)
        ]

    def times_drawn(self, plan: Sequence[LeafPlan]) -> Column:
        """Return the number of epochs in which ``plan`` samples each row."""
        full_epochs = self._of_leaf([leaf.whole_epochs for leaf in plan])
        in_partial_epoch = self._draw(self._identity, full_epochs) <= self._of_leaf(
            [leaf.last_draw for leaf in plan]
        )
        return coalesce(full_epochs + in_partial_epoch.cast("int"), lit(0)).cast("int")

    def draw(self, documents: DataFrame, plan: Sequence[LeafPlan]) -> DataFrame:
        """Return each row once per epoch in which it is sampled, with a zero-based ``epoch`` column."""
        epochs = sequence(lit(0), lit(self._max_epochs))
        return documents.withColumn(
            "epoch", explode(F.slice(epochs, 1, self.times_drawn(plan)))
        )

    def _last_draws(
        self, token_counts: DataFrame, leaves: Sequence[LeafPlan]
    ) -> dict[int, int]:
        """Find each partial epoch's hash cutoff by radix selection, one digit per pass, to avoid sorting the rows."""
        remainders = {
            leaf_id: leaf.budget - leaf.whole_epochs * leaf.tokens
            for leaf_id, leaf in enumerate(leaves)
        }
        pending = [
            (leaf_id, leaves[leaf_id].whole_epochs, 0, remainder)
            for leaf_id, remainder in remainders.items()
            if remainder
        ]
        cutoffs, shift = {}, _SAMPLE_HASH_BITS
        while pending:
            pending_df = create_local_df(
                token_counts.sparkSession,
                pending,
                "leaf int, epoch long, prefix long, wanted long",
            )
            candidates = token_counts.join(broadcast(pending_df), "leaf")
            candidates = candidates.withColumn(
                "draw", self._draw(col("identity"), col("epoch"))
            )
            candidates = candidates.filter(shiftright("draw", shift) == col("prefix"))
            shift -= _DIGIT_BITS
            buckets = candidates.groupBy(
                "leaf", "epoch", "wanted", shiftright("draw", shift).alias("cell")
            ).agg(
                F.sum("tokens").alias("tokens"),
                F.min("draw").alias("first"),
                F.max("draw").alias("last"),
            )
            preceding_tokens = F.sum("tokens").over(
                Window.partitionBy("leaf").orderBy("cell")
            ) - col("tokens")
            pending = []
            for bucket in (
                buckets.withColumn("rest", col("wanted") - preceding_tokens)
                .filter("rest BETWEEN 1 AND tokens")
                .collect()
            ):
                if bucket.first < bucket.last:
                    pending.append(
                        (bucket.leaf, bucket.epoch, bucket.cell, bucket.rest)
                    )
                else:
                    cutoffs[bucket.leaf] = (
                        bucket.last
                        if 2 * bucket.rest >= bucket.tokens
                        else bucket.last - 1
                    )
        return cutoffs

    def _draw(self, key_hash: Column, epoch: Column) -> Column:
        return shiftrightunsigned(
            xxhash64(key_hash, lit(self._seed).cast("long"), epoch),
            64 - _SAMPLE_HASH_BITS,
        )

    def _of_leaf(self, values: Sequence[int]) -> Column:
        return get(
            expr(f"array({', '.join(f'{value}L' for value in values)})"), self._leaf
        )

    def _leaf_number(self, node: Share, path: Path) -> Column:
        if not node.parts:
            return lit(self._paths.index(path))
        leaf_ids = {
            name: self._leaf_number(child, (*path, name))
            for name, child in node.parts.items()
        }
        default = leaf_ids.pop(OTHERS, lit(None))
        cases = when(lit(False), 0)
        for name, leaf_id in leaf_ids.items():
            cases = cases.when(self._levels[len(path)] == name, leaf_id)
        return cases.otherwise(default)


def allocate_budget(
    node: Share, budget: int, capacities: Mapping[Path, int], path: Path = ()
) -> dict[Path, int]:
    """Split ``budget`` into integer token budgets for the leaves under ``node``, capped at their total capacity."""
    if budget < 0:
        raise ValueError("A budget cannot be negative")
    if not node.parts:
        return {path: min(budget, capacities[path])}
    weights = {
        name: Fraction(child.weight)
        for name, child in node.parts.items()
        if child.weight
    }
    child_capacities = {
        name: _capacity(node.parts[name], capacities, (*path, name)) for name in weights
    }
    budgets = {}
    remaining_weight = sum(weights.values())
    # Allocate in ascending order of capacity per unit weight, so any shortfall is shared by the remaining children.
    for name in sorted(
        weights, key=lambda name: (child_capacities[name] / weights[name], name)
    ):
        allocation = min(
            child_capacities[name], round(budget * weights[name] / remaining_weight)
        )
        budgets |= allocate_budget(
            node.parts[name], allocation, capacities, (*path, name)
        )
        budget = budget - allocation
        remaining_weight = remaining_weight - weights[name]
    return budgets


def _capacity(node: Share, capacities: Mapping[Path, int], path: Path) -> int:
    if not node.parts:
        return capacities[path]
    return sum(
        _capacity(child, capacities, (*path, name))
        for name, child in node.parts.items()
        if child.weight
    )


def _leaf_paths(node: Share) -> list[Path]:
    if node.weight < 0:
        raise ValueError("A weight cannot be negative")
    return [
        (name, *path)
        for name, child in node.parts.items()
        for path in _leaf_paths(child)
    ] or [()]
