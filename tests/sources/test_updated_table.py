"""Tests that merges give the same result regardless of update order, batching, duplicates and interruptions."""

from datetime import UTC, datetime

import pytest

from farewright.sources.tables import read_in_batches
from farewright.sources.updated_table import UpdatedTable
from tests.support.compare import assert_same_rows

UPDATE_SCHEMA = (
    "update_id bigint, updated_at timestamp, withdrawn boolean, id bigint, name string"
)
EARLY = datetime(2025, 1, 1, tzinfo=UTC)
LATE = datetime(2025, 6, 1, tzinfo=UTC)
INITIAL_ROWS = [(1, "a"), (1, "a again"), (2, "b"), (3, "c"), (3, "c"), (None, "no id")]
UPDATES = [
    (10, LATE, True, 2, None),
    (11, EARLY, False, 2, "too old to revive it"),
    (12, EARLY, False, 1, "loses the tie"),
    (13, EARLY, None, 1, None),
    (14, None, False, 1, "undated"),
    (15, None, False, 4, "new"),
    (16, LATE, True, 5, None),
    (17, LATE, False, None, "for nobody"),
]
FINAL_ROWS = [
    (1, None, 13),
    (3, "c", None),
    (3, "c", None),
    (None, "no id", None),
    (4, "new", 15),
]


@pytest.fixture
def stored(spark, table, tmp_path) -> UpdatedTable:
    target = UpdatedTable(spark, str(tmp_path), "id", batches_per_snapshot=2)
    target.create(table("id bigint, name string", INITIAL_ROWS))
    return target


@pytest.mark.parametrize(
    "batches",
    [
        [UPDATES * 2],
        [UPDATES[0::3], UPDATES[2::3], UPDATES[1::3]],
        [UPDATES[1::3], [], UPDATES],
    ],
)
def test_merge_result_is_independent_of_batching(stored, table, batches):
    for index, batch in enumerate(batches):
        assert stored.merge(f"day-{index}", table(UPDATE_SCHEMA, batch))
    assert_same_rows(stored.read(), FINAL_ROWS)
    assert {row.update_id for row in stored.rejected().collect()} == {17}


def test_merge_is_idempotent_and_writes_only_changed_rows(stored, table):
    stored.merge("first", table(UPDATE_SCHEMA, UPDATES))
    assert not stored.merge("first", table(UPDATE_SCHEMA, UPDATES))
    stored.merge("again under another name", table(UPDATE_SCHEMA, UPDATES))
    assert [
        stored.changed_in([batch]).count() for batch in stored.log.all_batches()
    ] == [4, 0]
    assert_same_rows(stored.read(), FINAL_ROWS)


def test_interrupted_merge_leaves_table_unchanged(spark, stored, table, tmp_path):
    with pytest.raises(InterruptedError), stored.merging(
        "first", table(UPDATE_SCHEMA, UPDATES)
    ):
        raise InterruptedError
    reopened = UpdatedTable(spark, str(tmp_path), "id")
    assert_same_rows(reopened.read().drop("update_id"), INITIAL_ROWS)
    assert reopened.merge("first", table(UPDATE_SCHEMA, UPDATES))
    assert_same_rows(reopened.read(), FINAL_ROWS)


@pytest.mark.parametrize(
    "values",
    [[], [None, None], [5] * 9, [None, *range(2**63 - 30, 2**63)], list(range(-9, 9))],
)
@pytest.mark.parametrize("count", [1, 3])
def test_read_in_batches_returns_each_row_once(spark, table, tmp_path, values, count):
    table("n bigint", zip(values)).write.parquet(str(tmp_path / "history"))
    batches = read_in_batches(spark, str(tmp_path / "history"), count)
    assert len(batches) == count
    assert_same_rows([row for batch in batches for row in batch.collect()], zip(values))
