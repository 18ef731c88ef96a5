"""Parse typed values from the strings in spreadsheets and CSV exports."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing in raw files, matching the pandas default NA values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The token for a true flag, and the formatting symbols to strip from percentages and currency amounts.
TRUE_FLAG = "t"
PERCENT_SYMBOLS = "%"
MONEY_SYMBOLS = "$,"

# Spark's casts also accept strings such as '12d', '0x1p3' and 'Infinity'. Restricted to these characters, they accept
# only standard numbers: a sign, ASCII digits with a decimal point, and an exponent, with surrounding spaces.
_DIGIT_CHARACTERS = r"0-9 +\-"
_NUMBER_CHARACTERS = _DIGIT_CHARACTERS + ".eE"


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value tokens with null, leaving other values unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_flag(text: Column) -> Column:
    """Return true for exactly 't' and false for everything else, including null."""
    return text.cast("string").eqNullSafe(TRUE_FLAG)


def parse_boolean(text: Column) -> Column:
    """Parse 'true' or 'false' case-insensitively; return null otherwise."""
    lowercased = F.lower(text)
    return F.when(lowercased.isin("true", "false"), lowercased == "true")


def parse_number(text: Column, symbols: str = "") -> Column:
    """Remove all occurrences of `symbols` and parse the rest as a double; return null if unparseable."""
    has_valid_chars = _contains_only(text, _NUMBER_CHARACTERS + re.escape(symbols))
    return F.when(has_valid_chars, _strip_symbols(text, symbols).try_cast("double"))


def parse_digits(text: Column) -> Column:
    """Parse optionally signed digits as a bigint; return null on overflow or invalid input."""
    return F.when(_contains_only(text, _DIGIT_CHARACTERS), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number such as '3', '3.0' or '3e2' as a bigint; return null on overflow or invalid input."""
    approx = parse_number(text)
    exact = text.try_cast("decimal(38, 18)")
    is_zero = (approx == 0) & ~text.rlike(r"\A[^eE]*[1-9]")
    # Check the magnitude first, because the decimal cast is slow on very large exponents.
    fallback = F.when(is_zero, 0).when(
        F.abs(approx).between(1, 1e19) & (exact % 1 == 0), exact.try_cast("bigint")
    )
    return F.coalesce(parse_digits(text), fallback)


def parse_percent(text: Column) -> Column:
    """Parse a percentage as a fraction, ignoring every '%': '57%' becomes 0.57. Return null if unparseable."""
    return parse_number(text, PERCENT_SYMBOLS) / 100


def parse_money(text: Column) -> Column:
    """Parse a currency amount, ignoring every '$' and ',': '$2,410.50' becomes 2410.5. Return null if unparseable."""
    return parse_number(text, MONEY_SYMBOLS)


def is_unparseable(text: Column, symbols: str) -> Column:
    """Return true if the text, with `symbols` removed, is neither a number nor missing (null or 'nan')."""
    is_nan = F.lower(F.trim(_strip_symbols(text, symbols))) == "nan"
    return text.isNotNull() & parse_number(text, symbols).isNull() & ~is_nan


def _contains_only(text: Column, allowed_chars: str) -> Column:
    return text.cast("string").rlike(rf"\A[{allowed_chars}]++\z")


def _strip_symbols(text: Column, symbols: str) -> Column:
    stripped = text.cast("string")
    for symbol in symbols:
        stripped = F.replace(stripped, F.lit(symbol))
    return stripped
