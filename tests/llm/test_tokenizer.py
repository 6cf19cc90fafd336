"""Tests that word-by-word encoding matches the token IDs the tokenizer libraries produce for whole texts."""

import json
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from tests.llm.support import EDGE_CASE_TEXTS
from veilframe.llm import tokenizer as module
from veilframe.llm.tokenizer import Encoder, Tokenizer

FRAGMENTS = [
    *"a b the The 's 'll ' . , ... 1 23 é É ß Σ 漢 🙁 < > | <|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
    *"    \n\n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff\u0301\u0338",
]


def make_fuzz_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)
    ] + EDGE_CASE_TEXTS[1:]


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def reference_token_ids(tokenizer, texts):
    if tokenizer.library == "sentencepiece":
        return sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.definition
        ).encode(texts)
    model = tokenizers.Tokenizer.from_buffer(tokenizer.definition)
    return [model.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_ids_match_library_before_and_after_cache_fills(name, monkeypatch):
    monkeypatch.setattr(module, "_REMEMBERED_BYTES", 500_000)
    tokenizer = Tokenizer.load(name)
    encoder = Encoder(tokenizer)
    assert (tokenizer.word_by_word, tokenizer.ignores_spacing) == (
        name.endswith(".json"),
        name.startswith("word"),
    )
    for texts in (
        [],
        [""],
        make_fuzz_texts(3000),
        make_fuzz_texts(20_000),
        make_fuzz_texts(3001),
    ):
        assert encode(encoder, texts) == reference_token_ids(tokenizer, texts)


@pytest.mark.parametrize("setting", ["add_prefix_space", "use_regex", "lstrip"])
def test_incompatible_settings_fall_back_to_whole_text_encoding(tmp_path, setting):
    original = Tokenizer.load("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])
    definition = json.loads(original.definition)
    section = (
        definition["added_tokens"][0]
        if setting == "lstrip"
        else definition["pre_tokenizer"]
    )
    section[setting] = not section[setting]
    (tmp_path / "changed.json").write_text(json.dumps(definition))
    modified = Tokenizer.load(str(tmp_path / "changed.json"))
    assert not modified.word_by_word and modified.version() != original.version()
    assert encode(Encoder(modified), make_fuzz_texts(300)) == reference_token_ids(
        modified, make_fuzz_texts(300)
    )


def test_rejects_tiktoken_rank_files():
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.load("byte_bpe_50k.tiktoken")
