"""Tests for lexicon learning and feature extraction, using synthetic unwanted terms."""

import pickle

from farewright.llm.lexicon import LEXICON_FEATURES, Lexicon, learn_lexicon
from tests.llm.prose import generate_text


def test_learns_stems_and_ignores_single_document_terms(table):
    rows = [(i, True, generate_text(50, i) + " zorn") for i in range(100)]
    rows += [
        (100 + i, False, f"{generate_text(50, i)} zorb{i} zorb{i}x quux")
        for i in range(10)
    ]
    rows += [(200, False, " ".join(f"lone{i}" for i in range(50))), (201, False, "")]
    assert set(
        learn_lexicon(
            table("doc_id bigint, good boolean, words string", rows), 100
        ).rates
    ) == {"zorb", "quux "}


def test_terms_match_word_prefixes_and_features_scale_with_density():
    lexicon = pickle.loads(pickle.dumps(Lexicon({"zorb": 1e-5, "quux ": 1e-5})))
    for text in ("", "azorb quuxes zor"):
        assert (
            lexicon.features(text)
            == Lexicon({}).features("zorb")
            == [0] * LEXICON_FEATURES
        )
    dense, sparse = (
        lexicon.features(f"zorbed {generate_text(size, 'filler')} quux")
        for size in (20, 5000)
    )
    assert all(high > low > 0 for high, low in zip(dense, sparse))
