"""Tests for token counting against the SentencePiece unigram encoder."""

import os
import random
import struct
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from farewright.llm.queries import TOKENIZER_FILE, token_counts
from farewright.llm.token_counts import UnigramCounter, count_tokens
from tests.support.compare import assert_same_rows, run_duckdb_query

# Serialized protobuf fields of a SentencePiece model: the unigram model type and the <unk> piece.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"
UNKNOWN_PIECE = b"\x0a\x09\x0a\x05<unk>\x18\x02"


@pytest.fixture(scope="module")
def model_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=Path(model_path).read_bytes() + UNIGRAM_TRAINER_SPEC
    )


def build_fake_model(scores: dict[str, float]) -> bytes:
    def encode_field(payload: bytes) -> bytes:
        return b"\x0a" + bytes([len(payload)]) + payload

    pieces = (
        encode_field(encode_field(piece.encode()) + b"\x15" + struct.pack("<f", score))
        for piece, score in scores.items()
    )
    return UNKNOWN_PIECE + b"".join(pieces) + UNIGRAM_TRAINER_SPEC


def test_corpus_token_counts_match_sentencepiece(spark, corpus_dir, encoder):
    rows = run_duckdb_query(
        corpus_dir, "SELECT doc_id, text FROM documents"
    ).to_pylist()
    expected = [(row["doc_id"], len(encoder.encode(row["text"]))) for row in rows]
    assert_same_rows(token_counts(spark, corpus_dir), expected)


def test_edge_case_rows(documents, odd_rows, model_path, encoder):
    rows = [*odd_rows, (20, "a" + " " * 37 + "b <s> ▁ </s>  "), (21, "x" * 20_000)]
    expected = [(doc_id, len(encoder.encode(text or ""))) for doc_id, text, *_ in rows]
    assert_same_rows(count_tokens(documents(rows), model_path), expected)


def test_long_text_without_spaces_is_split_into_short_viterbi_segments(
    model_path, encoder
):
    text = "".join(
        random.Random(0).choices("的一是不了人我在有他这中大来上国。，龘ab", k=100_000)
    )
    counter = UnigramCounter(Path(model_path).read_bytes())
    with patch.object(counter, "_viterbi", wraps=counter._viterbi) as viterbi:
        assert counter.count(pa.array(["", text])).tolist() == [
            0,
            len(encoder.encode(text)),
        ]
    assert (
        max(lengths.max() for (*_, lengths, _), _ in viterbi.call_args_list)
        < len(text) / 20
    )


def test_empty_input(documents, model_path):
    assert count_tokens(documents(), model_path).count() == 0


@pytest.mark.parametrize("across_words", [False, True])
@pytest.mark.parametrize(
    "scores",
    [(-1.0, -2.0, -3.0), (-7.1, -14.2, -21.3, -7.099)],
    ids=["ties", "rounding"],
)
def test_handles_score_ties_rounding_and_consecutive_unknown_characters(
    scores, across_words
):
    rng = random.Random(3)
    stems = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("abc", repeat=size)
    ]
    pieces = [
        "▁",
        *rng.sample(stems, 60),
        *("▁" + stem for stem in rng.sample(stems, 30)),
        *["a▁b"] * across_words,
    ]
    model = build_fake_model({piece: rng.choice(scores) for piece in pieces})
    texts = [
        "".join(rng.choices("aaabbbcc  é", k=size)) for size in [*range(200), 25_000]
    ]
    texts += ["".join(rng.choices("abcééé", k=14_000)), "é" * 4000]
    expected = [
        len(tokens)
        for tokens in SentencePieceProcessor(model_proto=model).encode(texts)
    ]
    assert UnigramCounter(model).count(pa.array(texts)).tolist() == expected
