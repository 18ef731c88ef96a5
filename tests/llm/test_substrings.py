"""Tests for substring deduplication against SQL and a brute-force sliding-window reference."""

import math

import numpy as np
import pytest

from farewright.llm.queries import substring_dedup
from farewright.llm.queries_sql import SUBSTRING_DEDUP
from farewright.llm.substrings import count_min_estimates, remove_repeated_passages
from tests.llm.prose import generate_text
from tests.support.compare import assert_matches_sql, assert_same_rows


def reference_substring_removal(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text, *_ in rows
    ]
    min_ranks, result = {}, []
    for _, rank, words in tokenized_docs:
        for window in zip(*(words[offset:] for offset in range(window_size))):
            min_ranks[window] = min(min_ranks.get(window, rank), rank)
    for doc_id, rank, words in tokenized_docs:
        starts = [
            start
            for start in range(len(words) - window_size + 1)
            if min_ranks[tuple(words[start : start + window_size])] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        remaining_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append(
            (doc_id, len(words), len(removed_positions), remaining_text.decode())
        )
    return result


def test_corpus_deduplication_matches_sql(spark, corpus_dir):
    assert_matches_sql(substring_dedup(spark, corpus_dir), corpus_dir, SUBSTRING_DEDUP)


def test_edge_case_rows(documents, odd_rows):
    rows = [*odd_rows, (None, odd_rows[5][1])]
    assert_same_rows(
        remove_repeated_passages(documents(rows)).drop("removed_spans"),
        reference_substring_removal(rows, 13),
    )


def test_empty_input(documents):
    assert remove_repeated_passages(documents()).count() == 0


@pytest.mark.parametrize("window, counters", [(1, 4), (4, 4), (4, 0.01)])
def test_result_is_independent_of_block_size_and_sketch_width(
    documents, window, counters
):
    rows = [
        (doc_id, generate_text(30, doc_id % 70, ["a", "B"])) for doc_id in range(100)
    ]
    result = remove_repeated_passages(
        documents(rows), window, block_bytes=500, counters_per_window=counters
    )
    assert_same_rows(
        result.drop("removed_spans"), reference_substring_removal(rows, window)
    )


def test_reports_removed_spans_and_keeps_repeats_within_document(documents):
    rows = [(1, "a b c a b c"), (2, "x a b c y b c a"), (3, "A b c")]
    expected = [
        (1, 6, 0, [], "a b c a b c"),
        (2, 8, 6, [(1, 4), (5, 8)], "x y"),
        (3, 3, 0, [], "A b c"),
    ]
    assert (
        sorted(remove_repeated_passages(documents(rows), window=3).collect())
        == expected
    )


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    hashes = np.unique(
        np.random.default_rng(0).integers(2**32, size=100_000, dtype=np.uint32)
    )
    estimates = count_min_estimates(
        np.append(hashes, hashes[:1000]), width=4 * len(hashes)
    )
    assert estimates[:1000].min() >= 2 and estimates.min() >= 1
    assert (estimates[1000:-1000] > 1).mean() < 0.02


def test_documents_are_scanned_once(spark, corpus_dir):
    result = substring_dedup(spark, corpus_dir)
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
