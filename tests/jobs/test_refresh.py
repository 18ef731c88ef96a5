"""Tests that incrementally refreshed model input matches a full rebuild after every batch, replay or failure."""

from pathlib import Path

import pytest

from farewright.jobs.refresh import ModelInputTable
from farewright.sources.batch_log import BatchLog
from farewright.sources.scratch import create_scratch_folder
from tests.support.compare import assert_same_rows

REVIEW_SCHEMA = "review_id bigint, shuttle_id bigint"
UPDATE_SCHEMA = (
    "update_id bigint, withdrawn boolean, id bigint, company_id bigint, price double"
)


@pytest.fixture(params=[2, 32], ids=["compacting", "appending"])
def stored(request, spark, table, tmp_path) -> ModelInputTable:
    """Create a table where shuttles 1 to 3 are valid, 4 has a null price, and 5 has a review but no listing yet."""
    stored = ModelInputTable(spark, str(tmp_path), batches_per_snapshot=request.param)
    shuttles = table(
        "id bigint, company_id bigint, price double",
        [(1, 7, 10), (2, 7, 20), (3, 7, 30), (4, 7, None)],
    )
    stored.create(
        shuttles,
        table("id bigint", [(7,)]),
        table(REVIEW_SCHEMA, [(n, n) for n in range(1, 6)]),
    )
    return stored


@pytest.fixture
def apply(stored, table):
    def apply_batch(batch_id: str, reviews: list, updates: list) -> bool:
        updates_df = table(UPDATE_SCHEMA, updates).selectExpr(
            "*", "TIMESTAMP(NULL) AS updated_at"
        )
        return stored.apply(batch_id, table(REVIEW_SCHEMA, reviews), updates_df)

    return apply_batch


def collect_prices_by_review(stored: ModelInputTable) -> list[tuple]:
    return sorted(stored.read().select("review_id", "price").collect())


def test_batches_apply_inserts_updates_and_deletes(stored, apply):
    assert collect_prices_by_review(stored) == [(1, 10), (2, 20), (3, 30)]
    apply(
        "a",
        [(6, 1), (7, 2)],
        [(20, False, 2, 7, 21), (21, False, 4, 7, 40), (22, False, 5, 7, 50)],
    )
    assert collect_prices_by_review(stored) == [
        (1, 10),
        (2, 21),
        (3, 30),
        (4, 40),
        (5, 50),
        (6, 10),
        (7, 21),
    ]
    apply("b", [(8, 1)], [(23, True, 1, None, None), (24, False, 4, 7, None)])
    assert collect_prices_by_review(stored) == [(2, 21), (3, 30), (5, 50), (7, 21)]
    apply("c", [(7, 2)], [(10, False, 1, 7, 11), (25, False, 2, 7, 22)])
    assert not apply("a", [(6, 1), (7, 2)], [])
    assert collect_prices_by_review(stored) == [
        (2, 22),
        (3, 30),
        (5, 50),
        (7, 22),
        (7, 22),
    ]


def test_batch_recomputes_only_affected_rows(stored, apply):
    apply("a", [(6, 1)], [(20, False, 2, 7, 21)])
    assert_same_rows(
        stored.log.read(stored.log.all_batches(), "model_input").select("review_id"),
        [(2,), (6,)],
    )


def test_failed_batch_has_no_effect_and_can_be_retried(spark, stored, apply, table):
    failing_df = spark.range(1).selectExpr(
        "id AS review_id", "BIGINT(raise_error('disk full')) AS shuttle_id"
    )
    withdrawal_df = table(
        f"{UPDATE_SCHEMA}, updated_at timestamp", [(20, True, 1, None, None, None)]
    )
    with pytest.raises(Exception, match="disk full"):
        stored.apply("a", failing_df, withdrawal_df)
    assert collect_prices_by_review(stored) == [(1, 10), (2, 20), (3, 30)]
    assert apply("a", [(6, 2)], [(20, True, 1, None, None)])
    assert collect_prices_by_review(stored) == [(2, 20), (3, 30), (6, 20)]


def test_single_shuttle_batch_prunes_files_cleans_up_scratch_and_does_not_rewrite_reviews(
    spark, table, tmp_path, monkeypatch
):
    stored = ModelInputTable(spark, str(tmp_path), bucket_bytes=200)
    shuttles = spark.range(200).selectExpr("id", "id AS company_id", "1D AS price")
    stored.create(
        shuttles,
        spark.range(500),
        spark.range(400).selectExpr("id AS review_id", "id % 200 AS shuttle_id"),
    )
    initial_files = {
        file.as_uri().replace("%3D", "=") for file in tmp_path.rglob("*.parquet")
    }
    scratch_dir = Path(
        create_scratch_folder(spark, "probe").removeprefix("file:")
    ).parent
    scratch_before = set(scratch_dir.iterdir())
    scanned_files = set()
    original_read = BatchLog.read

    def spy_read(*args, **kwargs):
        scanned_files.update((df := original_read(*args, **kwargs)).inputFiles())
        return df

    update_df = table(
        f"{UPDATE_SCHEMA}, updated_at timestamp", [(1, False, 7, 8, 2, None)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "read", spy_read)
        stored.apply("a", table(REVIEW_SCHEMA, [(400, 7)]), update_df)
    assert len(scanned_files & initial_files) == 3 and len(initial_files) > 60
    assert set(scratch_dir.iterdir()) == scratch_before

    stored.compact()
    assert not (stored.log.entries()[0] / "reviews").exists()
    assert collect_prices_by_review(stored) == [
        (key, 2 if key in (7, 207, 400) else 1) for key in range(401)
    ]
