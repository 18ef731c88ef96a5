"""Small corpus fixtures shared by the operator tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm.prose import generate_text

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "carried",
    "whole_row",
    "count",
    "block",
    "size",
    "copies",
    "target",
    "score",
    "accepted",
    "host",
    "path",
    "fingerprint",
    "component_id",
    "leaks",
    "contaminated",
    "position",
    "rank",
    "Shard",
    "slot",
    "n_tokens",
    "a.b",
)


@pytest.fixture(scope="session")
def corpus_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge-case rows: nulls in every column, empty and very long texts, duplicate texts and a duplicate row."""
    shared_text = generate_text(40, "shared")
    return [
        (0, None, "en", "a"),
        (1, "", None, "a"),
        (2, " \t\r\n\x0b\x0c", "en", None),
        (3, "One", "en", "b"),
        (4, "12 345 !?", "en", "b"),
        (5, shared_text, "en", "a"),
        (6, shared_text, "en", None),
        (7, generate_text(30, "twice"), "en", "b"),
        (7, generate_text(30, "twice"), "en", "b"),
        (8, generate_text(60_000, "long") + "\n" + shared_text, "en", "b"),
        (9, "ÉCOLE École naïve 東京 \U0001f600 \x00 end", "fr", "é"),
        (-(2**63), generate_text(20, "least"), "en", ""),
        (None, generate_text(20, "nameless"), None, None),
    ]


@pytest.fixture(scope="session")
def with_clashes():
    return lambda df: df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


@pytest.fixture(scope="session")
def documents(table, with_clashes):
    """Return a factory for document DataFrames that always include extra columns with conflicting names."""
    return lambda rows=(): with_clashes(
        table(DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in rows])
    )
