"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from farewright.llm.components import connected_components
from farewright.llm.queries import simhash_groups
from farewright.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.prose import generate_text
from tests.support.compare import assert_same_rows, run_duckdb_query

DOCUMENTS_FILE = "documents.parquet"


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bits = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    groups = {node: {node} for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= 3 and groups[left] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return {node: min(group) for node, group in groups.items()}


def test_corpus_with_near_duplicates_matches_pairwise_reference(
    spark, corpus_dir, tmp_path
):
    near_duplicates_sql = "SELECT -1 - doc_id, text || ' and three more' FROM documents WHERE doc_id < 200"
    pq.write_table(
        run_duckdb_query(
            corpus_dir,
            f"SELECT doc_id, text FROM documents UNION ALL {near_duplicates_sql}",
        ),
        tmp_path / DOCUMENTS_FILE,
    )
    rows = pq.read_table(tmp_path / DOCUMENTS_FILE).to_pylist()
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    components = reference_connected_components(fingerprints)
    assert (
        len(set(components.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(simhash_groups(spark, str(tmp_path)), expected)


def test_edge_case_rows(documents, odd_rows):
    canonical_ids = {1: 0, 2: 0, 6: 5}
    signed_fingerprints = [
        (doc_id, (reference_fingerprint(text) + 2**63) % 2**64 - 2**63)
        for doc_id, text, *_ in odd_rows
    ]
    assert_same_rows(
        near_duplicate_groups(documents(odd_rows)),
        [(*row, canonical_ids.get(row[0], row[0])) for row in signed_fingerprints],
    )


def test_empty_input(documents):
    assert near_duplicate_groups(documents()).count() == 0


def test_splitting_oversized_buckets_preserves_components(table):
    rng = random.Random(1)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(28), rng.randint(1, 9)))
        for _ in range(400)
    }
    edges = find_near_duplicate_edges(
        table("fingerprint bigint", zip(fingerprints)), max_distance=3, bucket_size=32
    )
    components = dict(connected_components(edges).collect())
    assert {
        node: components.get(node, node) for node in fingerprints
    } == reference_connected_components({node: node for node in fingerprints})


def test_chain_and_star_graphs_each_form_one_component(spark, as_if_large):
    chain_edges = spark.range(1, 16).selectExpr(
        "id * 7 % 17 AS node", "(id + 1) * 7 % 17 AS other"
    )
    star_edges = spark.range(100, 900).selectExpr("500L AS node", "id AS other")
    sizes = (
        connected_components(chain_edges.union(star_edges)).groupBy("component").count()
    )
    assert_same_rows(sizes, [(1, 16), (100, 800)])


def test_keeps_one_document_per_group(documents):
    text = generate_text(2000, "original")
    docs = documents(
        [
            (3, text),
            (2, text + " more"),
            (5, text.upper()),
            (4, "other"),
            (4, "other"),
            (None, "no id"),
        ]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated,
        docs.filter(F.col("doc_id").isin(2, 4) | F.isnull("doc_id")).distinct(),
    )


def test_keeps_one_document_per_group_with_duplicate_and_null_ids(
    documents, as_if_large
):
    texts = [generate_text(50, seed) for seed in range(5)]
    canonical_rows = [
        (1, texts[0]),
        (7, texts[1]),
        (7, texts[2]),
        (None, texts[3]),
        (None, texts[4]),
        (None, None),
    ]
    duplicate_rows = [
        (7, texts[0]),
        (None, texts[0]),
        (None, texts[1]),
        *[(None, texts[3])] * 20,
    ]
    deduplicated = drop_near_duplicates(
        documents(canonical_rows + duplicate_rows).withColumn(
            "tags", F.expr("map('kind', lang)")
        )
    )
    assert_same_rows(deduplicated.select("doc_id", "text"), canonical_rows)


def test_rejects_bucket_size_too_small_to_split(documents):
    with pytest.raises(ValueError):
        near_duplicate_groups(documents(), max_distance=5, bucket_size=8)
