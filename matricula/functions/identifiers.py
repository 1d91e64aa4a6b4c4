"""Application, payment and person numbers, which spreadsheets like to turn into floats."""

from matricula.functions.numbers import parse_double
from matricula.functions.text import (
    extract_full_match,
    sql_literal,
    matches,
    strip,
    regex_replace,
)

# An application number is '00-' and at least nine digits. Master contracts embed it in free text.
_APPLICATION_PREFIX = "00-"
_APPLICATION_DIGITS = 9
_EMBEDDED_NUMBER_PATTERN = r"(?U)Заявление\s+([0-9]+-[0-9]+)"
# Prefixed digits, and integers that a double represents exactly, need no numeric conversion.
_SIMPLE_NUMBER_PATTERN = (
    rf"(?:{_APPLICATION_PREFIX}(?=[0-9]+\z)|(?![0-9]{{16}}))([0-9]+)(?:\.0*)?"
)

_MAX_BIGINT = 2**63 - 1


def normalize_application_number(cell: str) -> str:
    """One spelling for '42', '42.0', '00-42' and '00-000000042', namely the last.

    Blank cells, 'nan' and 'None' are null. Other text is only stripped.
    """
    text = strip(cell)
    value = parse_double(text)
    digits = f"concat('{'0' * _APPLICATION_DIGITS}', {extract_full_match(text, _SIMPLE_NUMBER_PATTERN, group=1)})"
    padded = regex_replace(digits, rf"\A0*(?=[0-9]{{{_APPLICATION_DIGITS}}})")
    return f"""CASE
        WHEN {matches(cell, f"{_APPLICATION_PREFIX}[0-9]{{{_APPLICATION_DIGITS}}}")} THEN {cell}
        WHEN {matches(text, _SIMPLE_NUMBER_PATTERN)} THEN concat('{_APPLICATION_PREFIX}', {padded})
        WHEN abs({value}) < 1e18
            THEN format_string('{_APPLICATION_PREFIX}%0{_APPLICATION_DIGITS}d', try_cast({value} AS BIGINT))
        WHEN abs({value}) < double('Infinity') THEN concat('{_APPLICATION_PREFIX}', {_format_large_double(value)})
        WHEN {has_application_number(cell)} THEN {text}
    END"""


def has_application_number(cell: str) -> str:
    """Check whether `normalize_application_number` would be non-null, at a fraction of the cost."""
    return f"coalesce({strip(cell)} NOT IN ('', 'nan', 'None'), false)"


def _format_large_double(value: str) -> str:
    """Format every digit of a double beyond the bigint range; Spark stops at 17 significant digits.

    The value is scaled down by a power of two until it fits a bigint, then repeatedly doubled in
    groups of 18 digits. 18 groups are enough for the largest double.
    """
    exponent = f"try_cast(log2(abs({value})) AS INT) - 56"
    scaled = f"try_cast(abs({value}) / pow(2, {exponent}) AS BIGINT)"
    digit_groups = f"""aggregate(
        sequence(1, {exponent}),
        array_append(array_repeat(0L, 17), {scaled}),
        (parts, step) -> transform(parts, (part, i) ->
            part * 2 % {10**18} + if(get(parts, i + 1) >= {10**18 // 2}, 1, 0)),
        parts -> transform(parts, part -> format_string('%018d', part)))"""
    return f"concat(if({value} < 0, '-', ''), trim(LEADING '0' FROM array_join({digit_groups}, '')))"


def extract_application_number(cell: str) -> str:
    """The number in a sentence like 'Заявление 00-000017 от 01.07.2025', else null."""
    return f"nullif(regexp_extract({cell}, {sql_literal(_EMBEDDED_NUMBER_PATTERN)}, 1), '')"


def format_application_number(cell: str) -> str:
    """Format all-digit ids for reports as the prefix and exactly nine digits; others are unchanged."""
    digits = f"lpad(trim(LEADING '0' FROM {cell}), {_APPLICATION_DIGITS}, '0')"
    return f"if({matches(cell, '[0-9]+')}, concat('{_APPLICATION_PREFIX}', {digits}), {cell})"


def parse_payment_number(cell: str) -> str:
    """Parse optionally signed digits as a bigint, so that leading zeros are ignored."""
    return f"try_cast({extract_full_match(strip(cell), '[+-]?[0-9]+')} AS BIGINT)"


def parse_person_number(cell: str) -> str:
    """Parse a number as a bigint, rounding half to even, so that '123' equals '123.0'."""
    # The cast clamps the out-of-range 2^63 to the maximum bigint, which no double represents exactly.
    return (
        f"nullif(try_cast(rint({parse_double(strip(cell))}) AS BIGINT), {_MAX_BIGINT})"
    )
