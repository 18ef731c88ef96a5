"""Count tokens for a unigram tokenizer (Kudo, 2018) using a Viterbi search that never materializes the tokens.

An Aho-Corasick automaton finds the vocabulary matches once per distinct word in a chunk. The search is vectorized
across texts and tracks only the best score and its piece count. Tie-breaking matches SentencePiece's unigram
encoder: scores accumulate in single precision over the whole text, a path replaces another only if it is strictly
better (so the longer last piece wins), and running scores are recentred to zero when they grow large.
"""

import operator
import os
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farewright.llm.batches import chunks, run_starts
from farewright.llm.rows import (
    ID_ONLY,
    pack_passthrough,
    text_or_empty,
    unpack_passthrough,
)
from farewright.sources.location import Location

# SentencePiece constants: the whitespace marker, the penalty subtracted from the minimum score for an unknown
# character, and the magnitude above which running scores are recentred to zero.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10
_RECENTRE_ABOVE = 100_000

_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_WHOLE_TEXT = re.compile(".+", re.DOTALL)
_CHUNK_BYTES = 6 << 20
_LANE_CHARACTERS = 3200
_STEPS_PER_SHIFT = 32
# Lattice column indices: the length of the longest piece starting at a character, the character's UTF-8 byte count
# if it is unknown, and then one piece index per piece length.
_LONGEST, _UNKNOWN_BYTES, _PIECES = 0, 1, 2


def count_tokens(
    docs: DataFrame, model_path: str, keep_cols: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Compute `n_tokens` for each row: the number of pieces in the best-scoring segmentation of its full text.

    `model_path` points to a SentencePiece model; a path without a scheme is a local file. Its pieces and scores are
    treated as a unigram vocabulary regardless of how it was trained, and its normalisation rules are applied. If the
    model has byte pieces, an unknown character counts as one token per UTF-8 byte; otherwise consecutive unknown
    characters count as one token. No BOS or EOS token is added, so null and empty texts count 0. Requires no shuffle.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        _read_model(docs.sparkSession, model_path)
    )

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = UnigramCounter(model_broadcast.value)
        for texts in batches:
            counts = map(
                counter.count, chunks(texts, pc.binary_length(texts), _CHUNK_BYTES)
            )
            yield pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return unpack_passthrough(
        docs.select(
            pack_passthrough(docs, keep_cols), count(text_or_empty()).alias("n_tokens")
        ),
        n_tokens="n_tokens",
    )


def _read_model(spark: SparkSession, path: str) -> bytes:
    return Location(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    ).read_bytes()


def _find_lane_starts(
    lattice: np.ndarray, row_indices: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return the offsets that split texts into lanes: segments of similar length for the vectorized search.

    Splits fall on known characters that no match spans, so every path passes through them. Such characters exist
    even in scripts without spaces.
    """
    positions = np.arange(len(lattice), dtype=np.int32)
    prev_max_end = np.roll(np.maximum.accumulate(positions + lattice[:, _LONGEST]), 1)
    is_boundary = ((prev_max_end == positions) | (positions == 0)) & (
        lattice[:, _UNKNOWN_BYTES] == 0
    )
    boundaries = np.flatnonzero(is_boundary[row_indices])
    spans = pairwise([*text_starts, len(row_indices)])
    targets = [
        pos
        for start, stop in spans
        for pos in range(start + _LANE_CHARACTERS, stop, _LANE_CHARACTERS)
    ]
    next_boundary = boundaries.searchsorted(np.array(targets, np.int64))
    return np.union1d(
        text_starts, boundaries[next_boundary[next_boundary < len(boundaries)]]
    )


class UnigramCounter:
    """Token counter backed by a SentencePiece vocabulary."""

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(len(self._model))
        special_checks = (
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_unused,
            self._model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = self._model.id_to_piece(regular_ids)
        scores = np.float32(self._model.get_score(regular_ids))
        self._has_byte_pieces = any(map(self._model.is_byte, ids))
        self._lengths = np.int32([len(piece) for piece in pieces])
        # The two indices after the last piece are sentinels for "unknown character" and "no match".
        self._scores = np.float32([*scores, scores.min() - _UNKNOWN_PENALTY, -np.inf])
        # Single-character pieces match almost everywhere, so a lookup table is more efficient than the automaton.
        self._piece_of_character = np.full(sys.maxunicode + 1, len(pieces), np.int32)
        self._automaton = ahocorasick.Automaton()
        for index, piece in enumerate(pieces):
            if len(piece) == 1:
                self._piece_of_character[ord(piece)] = index
            else:
                self._automaton.add_word(piece, index << 32)
        self._automaton.make_automaton()
        # Every path passes through each word boundary, unless a piece can span one.
        self._splitter = (
            _WORD
            if _SPACE in pieces and all(map(_WORD.fullmatch, pieces))
            else _WHOLE_TEXT
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        words_per_text = (
            self._splitter.findall(self._model.normalize(text))
            for text in texts.to_pylist()
        )
        words = pa.chunked_array(
            [pa.array(text_words, pa.string()) for text_words in words_per_text],
            pa.string(),
        )
        if not len(words):
            return np.zeros(len(texts), np.int64)
        text_indices = np.repeat(
            np.arange(len(texts)), [len(text_words) for text_words in words.chunks]
        )
        encoded = words.combine_chunks().dictionary_encode()
        distinct_words = encoded.dictionary
        word_indices = encoded.indices.to_numpy()
        distinct_lengths = pc.utf8_length(distinct_words).to_numpy()
        lattice = self._lattice("".join(distinct_words.to_pylist()), distinct_lengths)

        # Map each character of the texts to its row in the lattice of distinct words.
        word_rows = (np.cumsum(distinct_lengths) - distinct_lengths)[word_indices]
        lengths = distinct_lengths[word_indices]
        word_starts = np.cumsum(lengths) - lengths
        row_indices = np.repeat((word_rows - word_starts).astype(np.int32), lengths)
        row_indices += np.arange(len(row_indices), dtype=np.int32)

        lane_starts = _find_lane_starts(
            lattice, row_indices, word_starts[run_starts(text_indices)]
        )
        text_indices = text_indices[word_starts.searchsorted(lane_starts, "right") - 1]
        counts = self._search(
            lattice, row_indices, lane_starts, ~run_starts(text_indices)
        )
        return np.bincount(text_indices, counts, len(texts)).astype(np.int64)

    def _lattice(self, words: str, word_lengths: np.ndarray) -> np.ndarray:
        """Build a lattice with one row per character of `words`, a concatenation of words of the given lengths."""
        matches = np.fromiter(
            starmap(
                operator.add, self._automaton.iter(words) if self._automaton else ()
            ),
            np.int64,
        )
        ends = matches.astype(np.int32)
        pieces = (matches >> 32).astype(np.int32)
        starts = ends - self._lengths[pieces] + 1
        char_to_word = np.repeat(
            np.arange(len(word_lengths), dtype=np.int32), word_lengths
        )
        within_word = char_to_word[starts] == char_to_word[ends]
        starts = starts[within_word]
        pieces = pieces[within_word]
        lengths = self._lengths[pieces]
        max_lengths = np.ones(len(words), np.int32)
        no_match = len(self._scores) - 1
        np.maximum.at(max_lengths, starts, lengths)
        dtype = np.min_scalar_type(max(no_match, max_lengths.max()))
        lattice = np.full((len(words), _PIECES + max_lengths.max()), no_match, dtype)
        lattice[starts, _PIECES + lengths - 1] = pieces
        code_points = np.frombuffer(words.encode("utf-32-le"), "<u4")
        lattice[:, _LONGEST], lattice[:, _PIECES] = (
            max_lengths,
            self._piece_of_character[code_points],
        )
        utf8_bytes = 1 + sum(
            (code_points >= limit).view(np.uint8) for limit in (0x80, 0x800, 0x10000)
        )
        lattice[:, _UNKNOWN_BYTES] = utf8_bytes * (lattice[:, _PIECES] == no_match - 1)
        return lattice

    def _search(
        self,
        lattice: np.ndarray,
        row_indices: np.ndarray,
        starts: np.ndarray,
        is_continuation: np.ndarray,
    ) -> np.ndarray:
        """Count the pieces in each lane. Long texts span several lanes so that they don't become stragglers.

        Floating-point rounding makes each lane depend on the previous lane's end score. The search starts from an
        estimate of that score and reruns the lane until its start score is correct.
        """
        lengths = np.diff(starts, append=len(row_indices))
        counts = np.zeros(len(starts), np.int64)
        start_scores, end_scores = np.zeros((2, len(starts)), np.float32)
        stale = np.ones(len(starts), bool)
        is_first_pass = True
        while stale.any():
            lanes = np.flatnonzero(stale)[np.argsort(-lengths[stale])]
            end_scores[lanes], counts[lanes] = self._viterbi(
                lattice, row_indices, starts[lanes], lengths[lanes], start_scores[lanes]
            )
            stale = is_continuation & (start_scores != np.roll(end_scores, 1))
            if not is_first_pass:
                stale &= ~np.roll(stale, 1)
            start_scores[stale], is_first_pass = np.roll(end_scores, 1)[stale], False
        return counts

    def _viterbi(
        self,
        lattice: np.ndarray,
        row_indices: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        start_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's best score and piece count, advancing all lanes one character at a time.

        Lanes must be sorted by descending length.
        """
        # Row `pos + k` of `best_scores` and `piece_counts` describes the best path ending k characters ahead.
        best_scores = np.full(
            (_STEPS_PER_SHIFT + lattice.shape[1], len(starts)), -np.inf, np.float32
        )
        piece_counts = np.zeros(best_scores.shape, np.int32)
        prev_is_unknown = np.zeros(len(starts), bool)
        best_scores[0], end_scores, totals, frontier = (
            start_scores,
            np.empty_like(start_scores),
            np.empty(len(starts), np.int64),
            0,
        )
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0] + 1)).tolist()
        for step, (n_active, n_remaining) in enumerate(pairwise(active_counts)):
            if step and step % _STEPS_PER_SHIFT == 0:
                for table in (best_scores, piece_counts):
                    table[:-_STEPS_PER_SHIFT, :n_active] = table[
                        _STEPS_PER_SHIFT:, :n_active
                    ]
                best_scores[-_STEPS_PER_SHIFT:, :n_active] = -np.inf
            nodes = lattice.take(row_indices[step:].take(starts[:n_active]), axis=0).T
            pos = step % _STEPS_PER_SHIFT
            max_length = int(nodes[_LONGEST].max())
            score = best_scores[pos, :n_active]
            best_scores[pos : pos + frontier + 1, :n_active] -= score * (
                np.abs(score) > _RECENTRE_ABOVE
            )
            scores = best_scores[pos + 1 : pos + 1 + max_length, :n_active]
            counts = piece_counts[pos + 1 : pos + 1 + max_length, :n_active]
            candidate_scores = (
                self._scores.take(nodes[_PIECES : _PIECES + max_length], mode="clip")
                + score
            )
            is_better = candidate_scores > scores
            frontier = max(frontier, max_length) - 1
            np.maximum(scores, candidate_scores, out=scores)
            counts += is_better * (piece_counts[pos, :n_active] + 1 - counts)
            unknown_bytes = nodes[_UNKNOWN_BYTES] * is_better[0]
            if self._has_byte_pieces:
                counts[0] += np.maximum(unknown_bytes, 1) - 1
            else:
                counts[0] -= (unknown_bytes > 0) & prev_is_unknown[:n_active]
                prev_is_unknown = unknown_bytes > 0
            if n_remaining < n_active:
                end_scores[n_remaining:n_active], totals[n_remaining:n_active] = (
                    scores[0, n_remaining:],
                    counts[0, n_remaining:],
                )
        return end_scores, totals
