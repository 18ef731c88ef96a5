"""An edit-distance index for word sequences, using CGK embeddings and bit-sampling LSH.

A CGK walk (Chakraborty, Goldenberg and Koucký, 2016) scans a window from left to right. Each step emits the current
word, and a random bit for that step and word determines whether to advance. Two walks misaligned by an edit quickly
resynchronize, so windows that are close in edit distance have embeddings that are close in Hamming distance.
Bits sampled from the embeddings serve as hash table keys, as in EmbedJoin (Zhang and Zhang, 2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from farewright.errors import NotConvergedError
from farewright.llm.batches import (
    HASH_MULTIPLIER,
    WordHashes,
    position_in_run,
    run_starts,
    window_hashes,
)

_KEYS_PER_WALK = 8
# Each key samples three steps of a walk, taking a different third of the word hash's bits from each.
_SAMPLED_BITS = np.uint64([(1 << 21) - 1, (1 << 42) - (1 << 21), (1 << 64) - (1 << 42)])
_CALIBRATION_TRIALS = 400
_MAX_WALKS = 4096
_CELLS_PER_SLICE = 1 << 19


class RandomWalks(NamedTuple):
    """Independent CGK embeddings: a random multiplier (`coins`) per step and walk, and the steps each key samples."""

    coins: np.ndarray
    sampled_steps: np.ndarray
    salts: np.ndarray

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted words by (step, walk, window). Windows end in a 0 sentinel that walks never pass."""
        words = windows.ravel()
        num_walks = self.coins.shape[1]
        positions = np.tile(np.arange(len(windows)) * windows.shape[1], (num_walks, 1))
        embeddings = np.empty((len(self.coins), *positions.shape), np.uint64)
        for step, multipliers in enumerate(self.coins):
            words.take(positions, out=embeddings[step], mode="clip")
            positions += (embeddings[step] * multipliers[:, None] >> 63).view(np.int64)
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute the LSH keys, with one column per window."""
        embeddings = self.embed(windows)
        walk_ids = np.arange(self.coins.shape[1])[:, None]
        keys = self.salts[:, :, None]
        for steps, bit_mask in zip(self.sampled_steps, _SAMPLED_BITS):
            keys = keys ^ (embeddings[steps, walk_ids] & bit_mask)
        return (keys * HASH_MULTIPLIER).reshape(-1, len(windows))


def draw_walks(
    window_size: int, num_walks: int, rng: np.random.Generator
) -> RandomWalks:
    """Generate random walks with two steps per word, the average needed to traverse a window."""
    multipliers = (
        rng.integers(2**64, size=(2 * window_size, num_walks), dtype=np.uint64) | 1
    )
    # Adjacent steps often emit the same word, so keys sample at most every third step.
    candidate_steps = np.resize(
        np.arange(0, 2 * window_size, 3), max(2 * window_size // 3, len(_SAMPLED_BITS))
    )
    shuffled = rng.permuted(
        np.tile(candidate_steps[:, None, None], (1, num_walks, _KEYS_PER_WALK)), axis=0
    )
    salts = rng.integers(2**64, size=(num_walks, _KEYS_PER_WALK), dtype=np.uint64)
    offsets = rng.integers(3, size=salts.shape)
    return RandomWalks(
        multipliers,
        (shuffled[: len(_SAMPLED_BITS)] + offsets) % (2 * window_size),
        salts,
    )


class HashFilter:
    """A membership filter for well-mixed 64-bit hashes, with no false negatives and at most 3% false positives."""

    def __init__(self, hashes: np.ndarray):
        bits = (32 * len(hashes) + 1).bit_length()
        self._shift = 64 - bits
        self._table = np.zeros(1 << bits, bool)
        self._table[hashes >> self._shift] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self._table.take((hashes >> self._shift).view(np.int64))


class WindowIndex:
    """An LSH index for matching passages of similar length with up to `max_edits` word edits.

    The number of walks doubles until the target `recall` is reached on calibration copies of the passages with
    `max_edits` random edits. Exact matches are always found.
    """

    def __init__(
        self, passages: Sequence[np.ndarray], max_edits: int, recall: float, seed: int
    ):
        rng = np.random.default_rng([seed, max_edits])
        self.window = min(map(len, passages))
        prefixes = np.array(
            [np.append(passage[: self.window], np.uint64(0)) for passage in passages]
        )
        self._pairs = HashFilter(
            np.concatenate([window_hashes(prefix[:-1], 2) for prefix in prefixes])
        )
        self._least_pairs = self.window - 1 - 2 * max_edits

        source_ids = rng.integers(len(passages), size=_CALIBRATION_TRIALS)
        edited_passages = [
            _apply_random_edits(passages[source_id], max_edits, rng)
            for source_id in source_ids
        ]
        trials = WordHashes(
            np.concatenate(edited_passages), np.cumsum([0, *map(len, edited_passages)])
        )
        self.measured_recall, num_walks = 0.0, 2
        while self.measured_recall < recall:
            if num_walks > _MAX_WALKS:
                raise NotConvergedError(
                    f"{max_edits} edits in {self.window} words don't allow a recall of {recall}"
                )
            self.walks = draw_walks(self.window, num_walks, rng)
            keys = np.hstack(
                [
                    self.walks.keys(prefixes[batch])
                    for batch in self._slices(len(prefixes))
                ]
            ).ravel()
            order = np.argsort(keys)
            self._keys = keys[order]
            self._passages = np.int32(order % len(prefixes))
            self._filter = HashFilter(keys)
            text_ids, _, passage_ids = self.search(
                trials, window_hashes(trials.hashes, 2)
            )
            self.measured_recall = (
                len(set(text_ids[passage_ids == source_ids[text_ids]]))
                / _CALIBRATION_TRIALS
            )
            num_walks *= 2

    def search(self, words: WordHashes, bigram_hashes: np.ndarray) -> np.ndarray:
        """Return windows that share a key with a passage, as three rows: text index, start offset, passage index."""
        text_ids, starts = self._possible_windows(words, bigram_hashes)
        matches = [np.empty((3, 0), np.int64)]
        offsets = np.arange(self.window + 1)
        for batch in self._slices(len(starts)):
            positions = starts[batch, None] + offsets
            mask = (positions < words.bounds[text_ids[batch] + 1, None]) & (
                offsets < self.window
            )
            window_ids, passage_ids = self._collisions(
                self.walks.keys(words.hashes.take(positions, mode="clip") * mask)
            )
            hit_text_ids = text_ids[batch][window_ids]
            matches.append(
                np.array(
                    [
                        hit_text_ids,
                        starts[batch][window_ids] - words.bounds[hit_text_ids],
                        passage_ids,
                    ]
                )
            )
        return np.hstack(matches)

    def _possible_windows(
        self, words: WordHashes, bigram_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and start positions of candidate windows, pruning those that cannot match.

        Each edit changes at most two bigrams, so a match must contain at least `_least_pairs` indexed bigrams.
        """
        hit_counts = np.zeros(len(words.hashes) + self.window, np.int32)
        hit_counts[1 : len(bigram_hashes) + 1] = self._pairs.holds(bigram_hashes)
        hit_counts = hit_counts.cumsum(dtype=np.int32)
        num_words = len(words.hashes)
        starts = np.flatnonzero(
            hit_counts[self.window - 1 : -1] - hit_counts[:num_words]
            >= self._least_pairs
        )
        text_ids = words.bounds.searchsorted(starts, "right") - 1
        last_positions = (
            np.minimum(starts + self.window, words.bounds[text_ids + 1]) - 1
        )
        is_candidate = (
            hit_counts[last_positions] - hit_counts[starts] >= self._least_pairs
        )
        return text_ids[is_candidate], starts[is_candidate]

    def _collisions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, passage) index pairs that share a key. `keys` has one column per window."""
        is_candidate = self._filter.holds(keys)
        window_ids = np.nonzero(is_candidate)[1]
        keys = keys[is_candidate]
        start = self._keys.searchsorted(keys)
        stop = self._keys.searchsorted(keys, "right")
        hits = np.repeat(np.arange(len(keys)), stop - start)
        pairs = np.sort(
            window_ids[hits] << 32
            | self._passages[start[hits] + position_in_run(run_starts(hits))]
        )
        return np.divmod(pairs[run_starts(pairs)], 1 << 32)

    def _slices(self, num_windows: int) -> list[slice]:
        batch_size = _CELLS_PER_SLICE // self.walks.coins.size + 1
        return [
            slice(start, start + batch_size)
            for start in range(0, num_windows, batch_size)
        ]


def _apply_random_edits(
    passage: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of the passage with `num_edits` random word substitutions, deletions or insertions."""
    words = passage.tolist()
    for position in sorted(
        rng.choice(len(words), num_edits, replace=False), reverse=True
    ):
        new_word = int(rng.integers(2**64, dtype=np.uint64))
        words[position : position + 1] = ([new_word], [], [new_word, words[position]])[
            rng.integers(3)
        ]
    return np.array(words, np.uint64)


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and the first such span's end offset.

    Uses the exact bit-parallel algorithm of Myers (1999), which encodes a column of the edit distance matrix as
    two bit vectors.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for stop, word in enumerate(text, 1):
        equal = match_masks.get(word, 0) | v_neg
        diag_zero = ((equal & v_pos) + v_pos ^ v_pos) | equal
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, stop))
    return best
