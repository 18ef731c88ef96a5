"""Tests for quality classifier accuracy on held-out labels and shrinkage of per-site rates."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farewright.llm.quality import (
    classify_documents,
    fit_classifiers,
    parse_host_and_path,
    with_site_posteriors,
)
from farewright.llm.queries import read_corpus_table, classify_quality, quality_scores

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
EVIDENCE_SCHEMA = "name string, host string, path string, evidence array<double>"


def test_accuracy_on_held_out_labels(spark, corpus_dir):
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    rows = (
        classify_quality(docs, labels.filter("doc_id % 4 > 0"))
        .join(labels.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.accepted for row in rows if row.quality and not row.toxic]) > 0.97
    )
    assert np.mean([row.accepted for row in rows if not row.quality]) < 0.05
    assert np.mean([row.accepted for row in rows if row.toxic]) < 0.1


def test_classifiers_fit_on_few_labels_generalize_to_larger_corpus(
    spark, corpus_dir, sample_root
):
    classifiers = fit_classifiers(
        *(
            read_corpus_table(spark, corpus_dir, name)
            for name in ("documents", "labels")
        )
    )
    docs, labels = (
        read_corpus_table(spark, str(sample_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    rows = (
        classify_documents(docs, classifiers, F.col("source"), F.col("lang"))
        .join(labels, "doc_id")
        .collect()
    )
    assert (
        np.mean([row.accepted for row in rows if row.quality and not row.toxic]) > 0.99
    )
    assert np.mean([row.accepted for row in rows if row.toxic]) < 0.05


def test_every_document_is_scored(spark, corpus_dir):
    rows = quality_scores(spark, corpus_dir).collect()
    assert len(rows) == read_corpus_table(spark, corpus_dir, "documents").count()
    assert all(row.keep == (row.quality >= 0.5 >= row.toxicity) for row in rows)


def test_site_priors_resolve_ambiguous_pages_and_sparse_sites_shrink_to_parent(
    table, as_if_large
):
    confident = (
        [("good", "news", 4.0)] * 60
        + [("good", "forum", -4.0)] * 20
        + [("junk", None, -4.0)] * 40
    )
    confident += [("good", "news", -4.0), ("junk", None, 4.0)]
    ambiguous = {
        "news": ("good", "news"),
        "forum": ("good", "forum"),
        "junk": ("junk", None),
    }
    ambiguous |= {"new path": ("good", "shop"), "new host": (None, "news")}
    rows = [(None, host, path, [log_odds]) for host, path, log_odds in confident]
    rows += [(name, *site, [0.0]) for name, site in ambiguous.items()] + [
        ("gem", "junk", None, [9.0])
    ]
    scored_rows = with_site_posteriors(table(EVIDENCE_SCHEMA, rows), 1).collect()
    scores = {row.name: row.posteriors[0] for row in scored_rows}

    corpus_rate = np.mean([1 / (1 + math.exp(-log_odds)) for *_, (log_odds,) in rows])
    assert (
        scores["news"].posterior > 0.9
        and scores["forum"].posterior < 0.15
        and scores["junk"].posterior < 0.15
    )
    assert (
        scores["new path"].path == pytest.approx(scores["new path"].host)
        and scores["new path"].host > 0.65
    )
    assert scores["new host"] == pytest.approx((0.5, corpus_rate, corpus_rate, 0.5))
    assert scores["gem"].posterior > 0.99


def test_shrinkage_suppresses_random_variation_between_sites(table):
    rng = np.random.default_rng(0)
    rows = [
        (None, f"host{n % 50}", f"path{n % 3}", [float(rng.choice([-5, 5]))])
        for n in range(3000)
    ]
    rates = (
        with_site_posteriors(table(EVIDENCE_SCHEMA, rows), 1)
        .selectExpr("posteriors[0].path")
        .collect()
    )
    assert np.ptp(rates) < 0.15


def test_edge_case_rows_and_uninformative_labels(
    table, documents, odd_rows, with_clashes
):
    labels = table(
        LABEL_SCHEMA,
        [(0, 1, None), (7, 1, None), (7, 1, None), (8, None, None), (None, 0, 1)],
    )
    rows = classify_quality(documents(odd_rows), with_clashes(labels)).collect()
    assert len(rows) == len(odd_rows)
    assert {row.doc_id: row.score for row in rows if not row.accepted} == {
        0: 0,
        1: 0,
        2: 0,
    }


def test_empty_input(table, documents):
    classifiers = fit_classifiers(documents(), table(LABEL_SCHEMA))
    assert (
        classify_documents(
            documents(), classifiers, F.col("source"), F.col("lang")
        ).count()
        == 0
    )


def test_parses_host_and_path_from_urls(table):
    urls = table(
        "url string",
        zip(
            [
                "https://Blog.Example.com:80/news/1?x=/y/",
                "http://example.com/p",
                "a b",
                None,
            ]
        ),
    )
    expected = [
        ("blog.example.com", "news"),
        ("example.com", ""),
        (None, None),
        (None, None),
    ]
    assert urls.select(*parse_host_and_path(F.col("url"))).collect() == expected
