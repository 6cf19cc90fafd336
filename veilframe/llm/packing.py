"""Pack examples into training sequences subject to three limits: tokens, segments and loss tokens.

Implements vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing"
(2011). Sequences are filled one at a time. Among the pieces that fit, the packer selects the one whose demand vector
has the largest weighted dot product with the remaining capacity, so a sequence with little loss budget left favors
prompt-heavy examples.

Each task packs its own partition in pools of a few megabytes. No shuffle is needed, and the only overhead of pooling
is one partially filled sequence per pool.

An empty text encodes to just the end token ID, and a very long text spans as many sequences as needed. Null keys are
preserved. Empty input produces empty output. Columns other than those specified are ignored.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from veilframe.functions.quoting import column
from veilframe.llm.batches import (
    to_binary_array,
    estimate_row_bytes,
    runs,
    to_valid_utf8,
)
from veilframe.llm.tokenizer import (
    ENCODE_BYTES,
    ID_TYPE,
    Encoder,
    Tokenizer,
    broadcast_encoder,
)

_PIECE_SCHEMA = "start long, length long, loss_tokens long, example_tokens long, sequence_id long, offset long, token_ids binary"
_SEQUENCES_PER_TASK = 1 << 33


class SequenceLimits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


def pack_examples(
    examples: DataFrame,
    tokenizer: Tokenizer,
    limits: SequenceLimits = SequenceLimits(),
    key: Sequence[str] = ("doc_id",),
    text: str = "text",
    prompt: str | None = None,
    end_id: int = 0,
    max_padding: int | None = None,
) -> DataFrame:
    """Pack examples and return one row per piece, with its ``key`` columns and its position in a sequence.

    An example consists of its ``prompt`` tokens, which are excluded from the loss, followed by its ``text`` tokens and
    ``end_id``, which are included. Null is treated as an empty string, and duplicate rows are separate examples. An
    example is split only if it exceeds a limit or, when ``max_padding`` is set, to fill a sequence that would otherwise
    need more padding than that. No tokens are dropped.

    A piece covers ``length`` of the example's ``example_tokens`` tokens, beginning at ``start``, and its last
    ``loss_tokens`` tokens count toward the loss. It is placed at ``offset`` in ``sequence_id``. ``token_ids`` holds the
    IDs as little-endian uint32 values. Sequence IDs are unique but not consecutive. Each partition is sorted by a hash
    of the key, which also breaks ties, so rerunning a task produces the same sequences.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1")
    get_encoder = broadcast_encoder(examples.sparkSession, tokenizer)
    key_aliases = [f"key_{i}" for i in range(len(key))]
    text_cols = to_valid_utf8(column(prompt) if prompt else lit("")), to_valid_utf8(
        column(text)
    )
    input_df = examples.select(*map(column, key), *text_cols).toDF(
        *key_aliases, "prompt", "text"
    )
    input_df = input_df.sortWithinPartitions(
        xxhash64(*key_aliases), *input_df.columns
    ).withColumn("task", spark_partition_id())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for pool in _iter_pools(batches):
            token_ids, offsets, loss_starts = _encode(pool, get_encoder(), end_id)
            sequence_idx, sequence_offset, start, stop = place_pieces(
                offsets, loss_starts, limits, max_padding
            ).T
            example_idx = np.searchsorted(offsets, start, "right") - 1
            piece_offsets = np.append(np.sort(start), len(token_ids))
            pieces = {
                "start": start - offsets[example_idx],
                "length": stop - start,
                "loss_tokens": _count_loss_tokens(
                    start, stop, loss_starts[example_idx]
                ),
                "example_tokens": np.diff(offsets)[example_idx],
                "sequence_id": pool["task"][0].as_py() * _SEQUENCES_PER_TASK
                + num_sequences
                + sequence_idx,
                "offset": sequence_offset,
                "token_ids": to_binary_array(token_ids, piece_offsets).take(
                    np.searchsorted(piece_offsets, start)
                ),
            }
            yield pa.record_batch(
                {
                    name: pool[name].combine_chunks().take(example_idx)
                    for name in key_aliases
                }
                | pieces
            )
            num_sequences += int(sequence_idx[-1]) + 1

    piece_fields = StructType.fromDDL(_PIECE_SCHEMA)
    schema = StructType(
        [
            *(
                StructField(name, input_df.schema[name].dataType)
                for name in key_aliases
            ),
            *piece_fields,
        ]
    )
    return input_df.mapInArrow(pack_partition, schema).toDF(*key, *piece_fields.names)


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id, token_ids, segment_lengths, segment_loss_tokens`` rows, padded to the token limit."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "loss_tokens", "token_ids"))
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            rpad(token_ids, limits.tokens * ID_TYPE.itemsize, padding).alias(
                "token_ids"
            ),
            col("parts.length").alias("segment_lengths"),
            col("parts.loss_tokens").alias("segment_loss_tokens"),
        )
    )


def place_pieces(
    offsets: np.ndarray,
    loss_starts: np.ndarray,
    limits: SequenceLimits,
    max_padding: int | None,
) -> np.ndarray:
    """Assign all of a pool's tokens to sequences and return ``sequence, offset, start, stop`` rows.

    Consecutive ``offsets`` delimit the examples, and ``loss_starts`` holds the index of each example's first loss token.
    """
    placements, items = [], []
    for start, end, loss_start in zip(
        offsets[:-1].tolist(), offsets[1:].tolist(), loss_starts.tolist()
    ):
        while start < end:
            stop = _max_piece_end(
                start, end, loss_start, limits.tokens, limits.loss_tokens
            )
            if stop - start == limits.tokens:
                placements.append((len(placements), 0, start, stop))
            else:
                items.append((start, stop, loss_start))
            start = stop

    starts, stops, loss_starts = np.array(items, np.int64).reshape(-1, 3).T
    demand = np.array(
        [
            stops - starts,
            np.ones(len(items)),
            _count_loss_tokens(starts, stops, loss_starts),
        ],
        float,
    )
    capacity = np.array(limits, float)
    # Normalize demand and remaining capacity by each limit, and weight it by the number of sequences it alone requires.
    weights = demand.sum(axis=1) / capacity**3
    pending = np.ones(len(items), bool)
    sequence_idx = len(placements)
    while pending.any():
        remaining = capacity.copy()
        while remaining[0] and remaining[1]:
            eligible = (
                pending & (demand[0] <= remaining[0]) & (demand[2] <= remaining[2])
            )
            if (
                not eligible.any()
                and max_padding is not None
                and remaining[0] > max_padding
                and remaining[2]
            ):
                eligible = pending
            best = np.where(eligible, (weights * remaining) @ demand, -1).argmax()
            if not eligible[best]:
                break
            start = int(starts[best])
            stop = int(
                _max_piece_end(
                    start, stops[best], loss_starts[best], remaining[0], remaining[2]
                )
            )
            placements.append(
                (sequence_idx, limits.tokens - int(remaining[0]), start, stop)
            )
            consumed = np.array(
                [stop - start, 0, _count_loss_tokens(start, stop, loss_starts[best])]
            )
            demand[:, best] -= consumed
            remaining -= consumed + (0, 1, 0)
            starts[best], pending[best] = stop, stop < stops[best]
        sequence_idx += 1
    return np.array(placements, np.int64).reshape(-1, 4)


def _max_piece_end(
    start: int, end: int, loss_start: int, max_tokens: int, max_loss_tokens: int
) -> int:
    """Return the largest end offset for a piece at ``start`` that satisfies the token and loss token limits."""
    return min(end, start + max_tokens, max(start, loss_start) + max_loss_tokens)


def _count_loss_tokens(
    start: np.ndarray, stop: np.ndarray, loss_start: np.ndarray
) -> np.ndarray:
    return np.maximum(stop - np.maximum(start, loss_start), 0)


def _iter_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's rows in size-bounded pools that are independent of the input batch boundaries."""
    remainder = []
    for batch in batches:
        table = pa.concat_tables([*remainder, pa.table(batch)])
        pools = [
            table[row_slice]
            for row_slice in runs(
                estimate_row_bytes(table["prompt"]) + estimate_row_bytes(table["text"]),
                ENCODE_BYTES,
            )
        ]
        yield from pools[:-1]
        remainder = pools[-1:]
    yield from remainder


def _encode(
    pool: pa.Table, encoder: Encoder, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize a pool and return the flattened token IDs, the example offsets and each example's loss start offset."""
    interleaved_idx = np.arange(2 * len(pool)).reshape(2, -1).T.ravel()
    token_ids, offsets = encoder.encode(
        pa.concat_arrays([*pool["prompt"].chunks, *pool["text"].chunks]).take(
            interleaved_idx
        )
    )
    end_id_shifts = np.arange(len(pool) + 1)
    return (
        np.insert(token_ids, offsets[2::2], end_id),
        offsets[::2] + end_id_shifts,
        offsets[1::2] + end_id_shifts[:-1],
    )
