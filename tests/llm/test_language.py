"""Tests for language identification accuracy on held-out texts."""

import numpy as np
import pytest

from farewright.llm.classifiers import fit_svm
from farewright.llm.language import fit_language_model, identify_languages
from farewright.llm.queries import language_id
from tests.llm.prose import SYLLABLES, generate_text
from tests.support.compare import run_duckdb_query

# Synthetic languages with real language codes. The three Romance languages differ by two syllables each.
LANGUAGES = {
    "es": [*SYLLABLES[:30], "ña", "ll"],
    "pt": [*SYLLABLES[:30], "ão", "nh"],
    "it": [*SYLLABLES[:30], "zz", "gli"],
    "de": SYLLABLES[30:],
    "xx": ["жа", "ки", "но"],
}


def generate_samples(counts_by_language: dict[str, int], seed: str) -> list[tuple]:
    labels = [lang for lang, count in counts_by_language.items() for _ in range(count)]
    return [
        (doc_id, generate_text(60, (seed, doc_id), LANGUAGES[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(
        documents(
            generate_samples(
                {"es": 2000, "pt": 30, "it": 30, "de": 30, "xx": 3}, "train"
            )
        ),
        150,
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in run_duckdb_query(corpus_dir, "FROM documents").to_pylist()
    }
    rows = language_id(spark, corpus_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(labels) and 0.15 < len(held_out_correct) / len(rows) < 0.25
    assert np.mean(held_out_correct) > 0.98 and all(0 <= row.score <= 1 for row in rows)


def test_distinguishes_similar_and_rare_languages(documents, model):
    assert model.between_families.classes == ["Germanic", "Romance", "xx"]
    assert len(model.within_family["Romance"].weights) == 3
    rows = identify_languages(
        documents(generate_samples(dict.fromkeys(LANGUAGES, 40), "test")),
        model,
        keep=["lang"],
    ).collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.97


def test_prediction_uses_full_text(documents, model):
    text = (
        generate_text(300, 1, LANGUAGES["de"])
        + " "
        + generate_text(30_000, 2, LANGUAGES["xx"])
    )
    assert identify_languages(documents([(1, text)]), model).first().lang_pred == "xx"


def test_edge_case_rows(documents, odd_rows):
    rows = identify_languages(
        documents(odd_rows), fit_language_model(documents(odd_rows))
    ).collect()
    assert len(rows) == len(odd_rows)
    undetermined = {row.doc_id: row[1:] for row in rows if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys([0, 1, 2, 4], ("und", 0, None))
    assert [row.doc_id for row in rows if row.lang_pred == "fr"] == [9]


def test_empty_input_or_training_set(documents, model):
    assert identify_languages(documents(), model).count() == 0
    assert (
        identify_languages(documents([(1, "text")]), fit_language_model(documents()))
        .first()
        .lang_pred
        == "und"
    )


def test_svm_maximizes_margin():
    features = np.float32([[0.6, 0.8], [1, 0], [-0.6, 0.8], [0, 1]])
    assert fit_svm(features, np.array([1, 1, -1, 0])) == pytest.approx(
        [1 / 0.6, 0], abs=0.02
    )
