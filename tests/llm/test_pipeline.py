"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from farewright.sources.scratch import materialize
from tests.llm.prose import apply_random_edits, generate_text, words

BENCHMARK_ITEM = words(40, "item")
CLEAN_DOC_IDS = set(range(100, 160))


@pytest.fixture(scope="module")
def planted_dir(table, documents, odd_rows, tmp_path_factory) -> str:
    """Write a synthetic corpus with low-quality (IDs 200+), toxic (300+), duplicate (400+) and leaked (500+) texts."""
    texts = {
        doc_id: generate_text(80 + 30 * (doc_id % 9), doc_id)
        for doc_id in CLEAN_DOC_IDS
    } | {100: generate_text(3000, 100)}
    texts |= {
        doc_id: "### ".join(words(90, doc_id)).upper() for doc_id in range(200, 230)
    }
    texts |= {
        doc_id: f"{generate_text(90, doc_id)} you nitwit {generate_text(40, -doc_id)}"
        for doc_id in range(300, 330)
    }
    texts |= {
        400: texts[101],
        401: texts[100] + " more",
        500: generate_text(50, 500)
        + " "
        + " ".join(apply_random_edits(BENCHMARK_ITEM, 3, 0)),
    }
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3]) for doc_id, text in texts.items()
    ] + odd_rows
    labels = [
        (doc_id, int(doc_id // 100 != 2), int(doc_id // 100 == 3))
        for doc_id in texts
        if doc_id % 5
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    documents(rows).write.parquet(f"{data_dir}/documents.parquet")
    table("doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table("item_id bigint, text string", [(1, " ".join(BENCHMARK_ITEM))]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    id_counts_by_stage = []
    input_rows = set(docs.collect())
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted_dir))
        assert set(rows := docs.collect()) <= input_rows
        id_counts_by_stage.append(Counter(row.doc_id for row in rows))
    accepted, deduplicated, decontaminated, mixed = id_counts_by_stage
    assert {
        doc_id for doc_id in accepted if doc_id and doc_id >= 100
    } == CLEAN_DOC_IDS | {400, 401, 500}
    assert not accepted.keys() & {0, 1, 2} and accepted[7] == 2
    assert (
        accepted - deduplicated == Counter([6, 7, 400, 401]) and deduplicated[None] == 1
    )
    assert deduplicated - decontaminated == Counter([500])
    assert mixed.keys() <= decontaminated.keys() and set(mixed.values()) == {1, 2}

    sharded = run(spark, planted_dir).collect()
    assert Counter(row.doc_id for row in sharded) == mixed
    assert len({(row.shard, row.slot) for row in sharded}) == len(sharded)


def test_each_stage_handles_empty_input(spark, documents, planted_dir):
    for _, stage in STAGES:
        assert stage(spark, documents(), planted_dir).count() == 0
