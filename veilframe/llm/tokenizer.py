"""Run public tokenizers in Spark tasks: ``tokenizers`` for ``.json`` files, ``sentencepiece`` for ``.model`` files.

Token IDs match the library's output, with no BOS, EOS or other added tokens, truncation or padding. Special tokens that
appear literally in a text get the library's default handling. If the tokenizer definition guarantees that no token
spans two words, each worker encodes each distinct word once, which is several times faster than encoding full texts.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable
from importlib import metadata
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession

from veilframe.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    chunks,
    flatten_bytes,
    map_texts,
)

ID_TYPE = np.dtype("<u4")
ENCODE_BYTES = 4 << 20
_LIBRARY_CALL_BYTES = 128 << 10
_REMEMBERED_BYTES = 48 << 20

# Tokenizer pipeline steps that are known to process each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_DROPPING_SPACES = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_SPLIT_KEEPING_SPACES = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)


class Tokenizer(NamedTuple):
    """A serialized tokenizer definition and the properties derived from it."""

    library: str
    definition: bytes
    word_by_word: bool = False
    ignores_spacing: bool = False

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Tokenizer":
        """Load a file from ``directory`` (default: ``TOKENIZER_DIR``). Only the calling process needs access to it."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        definition = path.read_bytes()
        if path.suffix == ".model":
            return cls("sentencepiece", definition)
        splitter = _detect_word_splitter(json.loads(definition))
        return cls(
            "tokenizers",
            definition,
            splitter is not None,
            splitter is _SPLIT_DROPPING_SPACES,
        )

    def version(self) -> str:
        """Return a digest of the tokenizer definition and its library version."""
        library_version = f"{self.library} {metadata.version(self.library)} "
        return hashlib.sha256(library_version.encode() + self.definition).hexdigest()


class Encoder:
    """A loaded tokenizer with a size-bounded cache of token IDs per word."""

    def __init__(self, tokenizer: Tokenizer):
        self._word_by_word = tokenizer.word_by_word
        self._words = self._word_ids = pa.array([], pa.binary())
        if tokenizer.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(
                model_proto=tokenizer.definition
            )
            self._ask = lambda texts: model.encode(texts, num_threads=1)
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            model = tokenizers.Tokenizer.from_buffer(tokenizer.definition)
            model.no_truncation()
            model.no_padding()
            self._ask = lambda texts: [
                encoding.ids
                for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
            ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array, and the offsets that delimit each text."""
        if self._word_by_word:
            data, text_offsets = flatten_bytes(texts)
            word_boundaries = _find_word_boundaries(data, text_offsets)
            token_ids, offsets = flatten_bytes(
                self._recall(to_binary_array(data, word_boundaries))
            )
            offsets = offsets[np.searchsorted(word_boundaries, text_offsets)]
        else:
            token_ids, offsets = flatten_bytes(self._encode_each(texts))
        return token_ids.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded_chunks = [pa.array([], pa.binary())]
        for chunk in chunks(texts.cast(pa.string()), _LIBRARY_CALL_BYTES):
            id_lists = self._ask(chunk.to_pylist())
            token_ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
            encoded_chunks.append(
                to_binary_array(
                    token_ids,
                    sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64)),
                )
            )
        return pa.concat_arrays(encoded_chunks)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Encode words using the cache. A full cache accepts no new entries, as frequent words tend to appear early."""
        encoded = words.dictionary_encode()
        dictionary_idx = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(dictionary_idx >= 0)
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[dictionary_idx[cache_hits]] = cache_hits
        new_words = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._word_ids, self._encode_each(new_words)])
        if self._words.nbytes + new_words.nbytes + word_ids.nbytes <= _REMEMBERED_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_idx).take(encoded.indices)


def broadcast_encoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the worker's encoder, cached while the worker has the broadcast."""
    broadcast_state = spark.sparkContext.broadcast({"tokenizer": tuple(tokenizer)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                Tokenizer(*broadcast_state.value["tokenizer"])
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def token_count(spark: SparkSession, text: Column, tokenizer: Tokenizer) -> Column:
    """Return the number of tokens in the full text, or 0 for null."""
    get_encoder = broadcast_encoder(spark, tokenizer)
    return map_texts(
        text,
        lambda texts: pa.array(np.diff(get_encoder().encode(texts)[1])),
        "long",
        ENCODE_BYTES,
    )


def _detect_word_splitter(definition: dict) -> dict | None:
    """Return the known splitter matching the first pre-tokenizer if words can be encoded independently, else None."""

    def get_steps(section: str, list_key: str) -> list[dict]:
        return (
            definition[section].get(list_key, [definition[section]])
            if definition.get(section)
            else []
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    is_word_local = all(
        any(
            normalizer.items() <= step.items() for normalizer in _WORD_LOCAL_NORMALIZERS
        )
        for step in [*get_steps("normalizer", "normalizers"), *remaining_steps]
    )
    added_tokens_supported = all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in definition.get("added_tokens", [])
    )
    matches = [
        splitter
        for splitter in (_SPLIT_DROPPING_SPACES, _SPLIT_KEEPING_SPACES)
        if splitter.items() <= first_step.items()
    ]
    return (
        matches[0]
        if matches
        and is_word_local
        and added_tokens_supported
        and not definition["model"].get("dropout")
        else None
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the known splitters always split, regardless of wider context.

    They split before a space or line feed whose next byte cannot start whitespace or a special token, and between a
    lowercase ASCII letter and a period or comma.
    """
    byte, next_byte = data[:-1], data[1:]
    starts_word = (next_byte > 0x20) & (next_byte < 0x7F) & (next_byte != ord("<"))
    starts_word |= (next_byte > 0xC2) & ((next_byte < 0xE1) | (next_byte > 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(byte)] = ((byte == ord(" ")) | (byte == ord("\n"))) & starts_word
    is_boundary[1 : len(data)] |= (
        (byte >= ord("a"))
        & (byte <= ord("z"))
        & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    # The lookahead for a text's last byte must not use the first byte of the next text.
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
