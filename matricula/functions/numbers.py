"""Parsers for numbers and booleans entered manually in spreadsheets."""

from collections.abc import Mapping

from matricula.functions.text import sql_literal, matches, strip, regex_replace

# Spark's casts also accept '12d', 'NaN' and hexadecimal text, so validate with a regex first.
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMERAL = _MANTISSA + r"(?:[eE][+-]?[0-9]++)?"
# Rescaling a decimal takes time proportional to its exponent, so values with long exponents skip
# the cast. They either overflow or round to zero.
_ZERO = r"[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)?"
_NONZERO_NUMERAL = rf"(?!{_ZERO}\z){_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?"
_UNDERFLOW_NUMERAL = rf"{_ZERO}|{_MANTISSA}[eE]-[0-9]++"
# Fast path for the common case, which can be cast directly.
_PLAIN_DIGITS = "[0-9]{1,9}"

# Accepted boolean values, in lowercase.
YES_NO = {"да": True, "yes": True, "1": True, "нет": False, "no": False, "0": False}
YES_NO_TRUE_FALSE = {**YES_NO, "true": True, "false": False}


def parse_double(text: str) -> str:
    """Parse ASCII digits with an optional sign, point and exponent as a double, or return null."""
    return f"CASE WHEN {matches(text, _NUMERAL)} THEN double({text}) END"


def parse_integer(cell: str) -> str:
    """Parse a whole number as an integer: '3.0' gives 3, while '2.5' and '3,0' give null."""
    value = parse_double(strip(cell))
    return f"""CASE WHEN {matches(cell, _PLAIN_DIGITS)} THEN int({cell})
        WHEN {value} % 1 = 0 THEN try_cast({value} AS INT) END"""


def parse_truncated_integer(cell: str) -> str:
    """Parse a number with spaces and a decimal comma, truncating toward zero: '-2,7' gives -2."""
    return f"try_cast({parse_double(_normalize_separators(cell))} AS INT)"


def parse_spaced_decimal(cell: str, precision: int, scale: int) -> str:
    """Parse a decimal from text like '245 000,50'. Only ASCII spaces may separate the digits."""
    return _to_decimal(cell, _normalize_separators(cell), precision, scale)


def parse_whitespace_decimal(cell: str, precision: int, scale: int) -> str:
    """Like `parse_spaced_decimal`, but any whitespace may separate the digits."""
    without_whitespace = regex_replace(cell, r"(?U)\s")
    return _to_decimal(
        cell, f"replace({without_whitespace}, ',', '.')", precision, scale
    )


def parse_boolean(cell: str, words: Mapping[str, bool]) -> str:
    """Look up the stripped, lowercased cell in `words`, returning null if it is not found."""
    pairs = ", ".join(f"{sql_literal(word)}, {value}" for word, value in words.items())
    return f"try_element_at(map({pairs}), lower({strip(cell)}))"


def _normalize_separators(cell: str) -> str:
    return f"replace(replace({strip(cell)}, ' ', ''), ',', '.')"


def _to_decimal(cell: str, text: str, precision: int, scale: int) -> str:
    """Cast a cell's normalized `text` to decimal (not via double), rounding half away from zero."""
    decimal_type = f"DECIMAL({precision}, {scale})"
    return f"""CASE WHEN {matches(cell, _PLAIN_DIGITS)} THEN try_cast({cell} AS {decimal_type})
        WHEN {matches(text, _NONZERO_NUMERAL)} THEN try_cast({text} AS {decimal_type})
        WHEN {matches(text, _UNDERFLOW_NUMERAL)} THEN CAST(0 AS {decimal_type}) END"""
