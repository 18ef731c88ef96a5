"""Tests for benchmark contamination detection against a dynamic-programming edit distance reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farewright.llm.cgk import WindowIndex, find_best_match_end, draw_walks
from farewright.llm.decontamination import BenchmarkIndex, drop_contaminated, find_leaks
from farewright.llm.queries import benchmark_leaks
from tests.llm.prose import apply_random_edits, generate_text, words
from tests.support.compare import assert_same_rows, run_duckdb_query

ITEM_SCHEMA = "item_id bigint, text string"


def reference_best_match_end(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_best_match_end(pattern, text)


def test_cgk_embedding_maps_single_deletion_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    text = rng.integers(1, 2**64, size=121, dtype=np.uint64)
    windows = np.pad([text[:60], np.delete(text[:61], 5), text[61:]], ((0, 0), (0, 1)))
    original, shortened, unrelated = draw_walks(60, 200, rng).embed(windows).T
    assert (
        np.median((original != shortened).mean(axis=1))
        < 0.2
        < 0.9
        < (original != unrelated).mean()
    )


def test_edited_items_meet_recall_target_with_exact_distances():
    items = [words(size, size) for size in [*range(1, 70, 3), 150]]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": map(" ".join, items)}),
        0.2,
        0.99,
        seed=0,
    )
    samples = [
        (
            item_id,
            words(seed % 7, "before")
            + apply_random_edits(item, len(item) // 5, seed)
            + words(seed % 5, "after"),
        )
        for item_id, item in enumerate(items)
        for seed in range(20)
    ]
    leaks = index.leaks(pa.array([" ".join(text) for _, text in samples]))
    assert (
        np.mean(
            [
                item_id in [leak[1] for leak in matches]
                for (item_id, _), matches in zip(samples, leaks)
            ]
        )
        >= 0.98
    )
    for (_, text), matches in zip(samples, leaks):
        for distance, item_id, start, stop in matches:
            assert (
                distance
                == reference_best_match_end(items[item_id], text[start:stop])[0]
                <= len(items[item_id]) // 5
            )


@pytest.mark.parametrize(
    ("size", "edits"), [(3, 1), (5, 1), (6, 1), (5, 2), (10, 2), (64, 12)]
)
def test_shortest_passages_per_edit_budget_meet_recall_target(size, edits):
    passages = np.random.default_rng(0).integers(
        1, 2**64, size=(5, size), dtype=np.uint64
    )
    assert WindowIndex(passages, edits, recall=0.99, seed=0).measured_recall >= 0.99


def test_flags_all_verbatim_leaks_and_few_other_documents(spark, corpus_dir):
    sql = "SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    verbatim_ids = set(run_duckdb_query(corpus_dir, sql)["doc_id"].to_pylist())
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, corpus_dir).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


def test_edge_case_rows_and_benchmark_items(table, documents, odd_rows, with_clashes):
    reformatted = odd_rows[5][1].upper().replace(" ", ",\n")
    items = [
        (2, reformatted),
        (2, reformatted),
        (1, odd_rows[5][1]),
        (3, None),
        (4, " ?! "),
        (None, "“naïve” 東京"),
    ]
    result = find_leaks(documents(odd_rows), with_clashes(table(ITEM_SCHEMA, items)))
    leaks_by_start = {
        start: [(0, item_id, start, start + 40) for item_id in (1, 2)]
        for start in (0, 60_000)
    }
    expected = {
        5: leaks_by_start[0],
        6: leaks_by_start[0],
        8: leaks_by_start[60_000],
        9: [(0, None, 2, 5)],
    }
    assert len(rows := result.collect()) == len(odd_rows)
    assert all(
        (row.contaminated, row.leaks)
        == (row.doc_id in expected, expected.get(row.doc_id, []))
        for row in rows
    )


def test_empty_corpus_or_benchmark(table, documents):
    assert find_leaks(documents(), table(ITEM_SCHEMA, [(1, "item")])).count() == 0
    assert_same_rows(
        drop_contaminated(documents([(1, "text")]), table(ITEM_SCHEMA)),
        documents([(1, "text")]),
    )


def test_finds_leaks_across_multiple_benchmark_passes(table, documents):
    items = [(key, generate_text(12, key)) for key in range(12)]
    docs = documents(
        [
            *items,
            (20, " ".join(text for _, text in items)),
            (21, " ".join(words(12, 0)[:8])),
        ]
    )
    result = find_leaks(docs, table(ITEM_SCHEMA, items), items_per_pass=5).selectExpr(
        "doc_id", "leaks.item_id"
    )
    assert dict(result.collect()) == {
        **{key: [key] for key, _ in items},
        20: list(range(12)),
        21: [],
    }
