"""Tests for tiled pairwise comparison within buckets."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import LARGE_TABLE_CONF, settings
from veilframe.llm.batches import runs
from veilframe.llm.buckets import find_close_pairs, map_tiles
from veilframe.plans.shaping import create_local_df

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


@pytest.mark.parametrize("slice_rows", [16, 100, 2048])
def test_pairs_with_a_resident_are_compared_once_in_bounded_tiles(spark, slice_rows):
    entries = [
        (0 if member < 300 else member % 40, member, member % 3 > 0)
        for member in range(500)
    ]
    entries += [(-1, member, False) for member in range(500, 800)]

    def emit_pairs(tiles):
        members = tiles["member"].to_numpy()
        max_tile_rows = max(
            pa.table(tiles)
            .group_by(["bucket", "tile"])
            .aggregate([([], "count_all")])[-1]
            .to_pylist()
        )
        for left, right in find_close_pairs(
            tiles, np.zeros((len(tiles), 1), np.uint64), 0
        ):
            yield pa.record_batch(
                {
                    "one": members[left],
                    "other": members[right],
                    "tile": np.full(len(left), max_tile_rows),
                }
            )

    with settings(spark, LARGE_TABLE_CONF | SMALL_BATCH_CONF):
        entries_df = create_local_df(
            spark, entries, "bucket long, member long, resident boolean"
        )
        pairs = (
            map_tiles(
                entries_df, emit_pairs, "one long, other long, tile long", slice_rows
            )
            .toArrow()
            .to_pylist()
        )
    expected = [
        (a[1], b[1])
        for a, b in combinations(entries, 2)
        if a[0] == b[0] and (a[2] or b[2])
    ]
    assert (
        sorted(tuple(sorted((row["one"], row["other"]))) for row in pairs) == expected
    )
    assert max(row["tile"] for row in pairs) <= 4 * slice_rows


def test_runs_respect_size_budget_and_keep_oversized_items():
    assert [(run.start, run.stop) for run in runs(np.array([2, 3, 9, 0, 5, 1]), 5)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
    assert list(runs(np.array([], int), 5)) == []
