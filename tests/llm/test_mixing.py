"""Tests for source mixing against reference target redistribution and sort-based Pareto sampling."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farewright.llm.mixing import mix_sources, mixed_corpus
from farewright.llm.queries import source_mix, source_weight
from tests.llm.prose import generate_text
from tests.support.compare import assert_same_rows, run_duckdb_query


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget, remaining_weight = 1.5 * sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        shares = {
            source: remaining_budget * weight / remaining_weight
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | shares
        for source in over_cap:
            capped_targets[source] = 2.0 * sizes[source]
            del weights[source]


def assert_follows_targets(plan: list, source_by_doc_id: dict) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[source_by_doc_id[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 0.01
        )


@pytest.fixture(scope="module")
def skewed(documents):
    return documents(
        [
            (doc_id, generate_text(1 + doc_id % 90, doc_id), "en", "aabc"[doc_id % 4])
            for doc_id in range(2000)
        ]
    )


def test_corpus_mix_meets_source_targets(spark, corpus_dir):
    rows = run_duckdb_query(corpus_dir, "SELECT * FROM documents").to_pylist()
    plan = source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        row["doc_id"]: len(row["text"].encode().split()) for row in rows
    }
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan)
    assert_follows_targets(plan, {row["doc_id"]: row["source"] for row in rows})


def test_edge_case_rows(documents, odd_rows):
    rows = [*odd_rows, (20, None, None, "wordless")]
    plan = mix_sources(documents(rows), source_weight(), volume=1.5).collect()
    assert len(plan) == len(rows)
    assert_follows_targets(plan, {doc_id: source for doc_id, _, _, source in rows})


def test_empty_input(documents):
    assert mix_sources(documents(), source_weight()).count() == 0


def test_fixed_document_count_selects_lowest_pareto_ranks(skewed):
    plan = mix_sources(
        skewed,
        F.lit(1),
        0.4,
        importance=F.length("text") ** 2,
        fixed="documents",
        keep=skewed.columns,
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "size"), 12) + 0.5
    ) / 2**52
    for _, rows in plan.withColumn("u", uniform_draw).toPandas().groupby("source"):
        assert (rows.chance * rows["size"]).sum() == pytest.approx(rows.target.max())
        ranks = rows.u / (1 - rows.u) * (1 - rows.chance) / rows.chance
        assert set(rows.index[rows.copies == 1]) == set(
            ranks.nsmallest(round(rows.chance.sum())).index
        )
        assert (
            rows.copies[rows.chance < 0.1].mean() < 0.1
            and rows.copies[rows.chance == 1].all()
        )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(skewed, request):
    expected = mix_sources(skewed, source_weight(), volume=1.5).collect()
    request.getfixturevalue("as_if_large")
    plan = mix_sources(skewed.repartition(5), source_weight(), volume=1.5)
    assert_same_rows(plan, expected)
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


def test_mix_upsamples_whole_rows_and_skips_null_weight_sources(documents):
    docs = documents([(1, "a b", "en", "x"), (2, "c d", "en", "y")])
    mixed = mixed_corpus(docs, F.when(F.col("source") == "x", 1))
    assert mixed.columns == docs.columns
    assert_same_rows(mixed, docs.where("doc_id = 1").collect() * 2)


def test_sampling_with_duplicate_ids_is_independent_of_input_order(documents):
    rows = [(None, f"text {i}") for i in range(10)]
    plans = (
        mix_sources(documents(rows[::step]), F.lit(1), volume=0.5, keep=["text"])
        for step in (1, -1)
    )
    forward, backward = (
        set(plan.where("copies = 1").select("text").collect()) for plan in plans
    )
    assert forward == backward and len(forward) == 5
