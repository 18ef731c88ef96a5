"""Tests for parsing flags, percentages, currency amounts and numbers from strings."""

import math
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from farewright.functions import text
from farewright.plans.inputs_sql import NUMBER_PATTERN


@pytest.fixture
def check(table):
    def assert_parses(parse_fn, expected: dict) -> None:
        parsed_df = table("raw string", zip(expected)).select(
            "raw", parse_fn(F.col("raw"))
        )
        assert dict(parsed_df.collect()) == expected

    return assert_parses


@pytest.fixture(params=["true", "false"], autouse=True)
def with_and_without_ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parse_flag_is_true_only_for_t(check):
    check(
        text.parse_flag,
        {"t": True} | dict.fromkeys(["f", "T", "true", " t", "", None], False),
    )


def test_parse_percent(check):
    valid = {
        "57%": 0.57,
        "150%": 1.5,
        "7": 0.07,
        " 87 %": 0.87,
        "%87": 0.87,
        "5%%": 0.05,
    }
    check(
        text.parse_percent,
        valid | dict.fromkeys(["%", "87,5%", "87％", "nan", "", None]),
    )


def test_parse_money(check):
    valid = {
        "$2,410.50": 2410.5,
        "-$5": -5.0,
        "7.104,00": 7.104,
        "$ 7.1e+03 ": 7100.0,
        "1e999": math.inf,
    }
    invalid = [
        "abc",
        "(5)",
        "$",
        "12d",
        "0x1p3",
        "1_000",
        "Infinity",
        "NaN",
        "5\n",
        "\t5",
        "1 0",
        "٣",
        None,
    ]
    check(text.parse_money, valid | dict.fromkeys(invalid))


def test_number_parsing_matches_grammar_for_all_short_strings(check):
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("1 +-.e", repeat=length)
    ]
    check(
        text.parse_number,
        {
            raw: float(raw) if re.fullmatch(NUMBER_PATTERN, raw) else None
            for raw in inputs
        },
    )
    check(
        text.parse_digits,
        {
            raw: int(raw) if re.fullmatch(r" *[+-]?1+ *", raw) else None
            for raw in inputs
        },
    )


def test_parse_whole_number_preserves_64_bit_precision(check):
    valid = {
        "3.0": 3,
        "3e2": 300,
        "-0.0": 0,
        f"{2**63 - 1}": 2**63 - 1,
        f"-{2**63}.00": -(2**63),
        "120e-1": 12,
    }
    invalid = [
        "3.5",
        f"{2**63}",
        f"{2**62}.5",
        "1e19",
        "1e-30",
        "1e999999999",
        "1e-999999999",
        "true",
        "0x10",
    ]
    check(text.parse_whole_number, valid | dict.fromkeys(invalid))


def test_missing_values_are_not_flagged_as_unparseable(check):
    expected = dict.fromkeys([None, "nan", "$NaN", "$5"], False) | dict.fromkeys(
        ["", "$", "NA", "-nan"], True
    )
    check(lambda raw: text.is_unparseable(raw, text.MONEY_SYMBOLS), expected)


def test_missing_tokens_match_exactly(check):
    check(
        text.null_if_missing,
        dict.fromkeys(text.MISSING_TOKENS) | {"na": "na", " NA": " NA", " ": " "},
    )


def test_parsers_accept_non_string_columns(table):
    df = table("flag boolean, rating bigint, price double", [(True, 57, 1.5e10)])
    parsed_df = df.select(
        text.parse_flag(df.flag),
        text.parse_percent(df.rating),
        text.parse_money(df.price),
    )
    assert parsed_df.first() == (False, 0.57, 1.5e10)
