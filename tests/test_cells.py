"""Test cell cleaning and parsing against examples and Python's parsers. All data is synthetic."""

import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest

from matricula.functions import dates, identifiers, numbers, program_names, text
from tests.support import NO_BREAK_SPACE, PRIVATE_USE, REPLACEMENT, make_df

master_amount = partial(numbers.parse_spaced_decimal, precision=20, scale=4)
bachelor_rank = partial(numbers.parse_whitespace_decimal, precision=10, scale=4)

EXAMPLES = {
    "scrubbed text": (
        text.sanitize_text,
        {
            f" a{REPLACEMENT}b ": "ab",
            f"{NO_BREAK_SPACE}Ёж\t": "Ёж",
            "  ": None,
            REPLACEMENT: "",
            f"a {PRIVATE_USE}": "a ",
            "a" + chr(0xF0000): "a",
            "None": "None",
            "№ 1\n2": "№ 1\n2",
        },
    ),
    "cut text": (
        partial(text.sanitize_text, limit=3),
        {f" a{REPLACEMENT}bcd": "abc", "ab c": "ab "},
    ),
    "trimmed text": (
        text.trim_text,
        {" a ": "a", "": None, "None": None, " None": "None", " ": ""},
    ),
    "whole number": (
        numbers.parse_integer,
        {
            "3": 3,
            " 3.0": 3,
            "1e2": 100,
            "-0": 0,
            "x": None,
            "1 000": None,
            "2.5": None,
            "3,0": None,
        }
        | {"2147483647": 2147483647, "2147483648": None, "1e999": None, "٣": None},
    ),
    "truncated number": (
        numbers.parse_truncated_integer,
        {"1 000": 1000, "2,7": 2, "-2,7": -2, "12d": None, "nan": None, "3e10": None},
    ),
    "master amount": (
        master_amount,
        {"245 000,50": Decimal("245000.5"), "-": None, "1,234.5": None}
        | {f"1{NO_BREAK_SPACE}000": None}
        | {"-0,00005": Decimal("-0.0001"), "1e16": None, "0e50": 0, "1e-999999999": 0},
    ),
    "bachelor rank": (
        bachelor_rank,
        {f"1{NO_BREAK_SPACE}000": 1000}
        | {"999999.99994": Decimal("999999.9999"), "999999.99995": None}
        | {"1000000": None, "1e999999999": None},
    ),
    "bachelor flag": (
        partial(numbers.parse_boolean, words=numbers.YES_NO),
        {" ДА ": True, "0": False, "y": None, "true": None},
    ),
    "master flag": (
        partial(numbers.parse_boolean, words=numbers.YES_NO_TRUE_FALSE),
        {"true": True, "False": False, "Нет": False, "+": None},
    ),
    "day-first date": (
        dates.parse_day_first_date,
        {
            "23.04.2025": date(2025, 4, 23),
            " 3.4.2025 9:05:01": date(2025, 4, 3),
            "31.02.2025": None,
        }
        | dict.fromkeys(["2025-04-23", "23.04.2025 10:15", "1.1.2025 24:00:00"])
        | dict.fromkeys(["1.1.25", "1.1.0000"]),
    ),
    "either date": (
        dates.parse_day_or_year_first_date,
        {
            "2025-7-1 0:0:0": date(2025, 7, 1),
            "01.07.2025": date(2025, 7, 1),
            "2025-07": None,
        },
    ),
    "application number": (
        identifiers.normalize_application_number,
        dict.fromkeys(
            ["42", "42.9", " 00-42", "00-0000000000042", "4.2e1"], "00-000000042"
        )
        | {"1234567890": "00-1234567890", "-7": "00--00000007", "00-0": "00-000000000"}
        | {"00-42.0": "00-42.0", "9007199254740993": "00-9007199254740992"}
        | {
            "00-x": "00-x",
            "nan": None,
            " ": None,
            "1e999": "1e999",
            "1e308": f"00-{int(1e308)}",
        },
    ),
    "quoted application number": (
        identifiers.extract_application_number,
        {
            f"Заявление{NO_BREAK_SPACE}00-000017 от 01.07.2025": "00-000017",
            "заявление 00-1": None,
        },
    ),
    "displayed application number": (
        identifiers.format_application_number,
        {
            "42": "00-000000042",
            "00-42": "00-42",
            "1234567890": "00-123456789",
            "0": "00-000000000",
        },
    ),
    "payment number": (
        identifiers.parse_payment_number,
        {" 007": 7, "+8": 8, "9.0": None, "3000000000": 3_000_000_000, "9" * 19: None},
    ),
    "person number": (
        identifiers.parse_person_number,
        {
            "123": 123,
            "123.0": 123,
            "123.7": 124,
            "2.5": 2,
            "x": None,
            str(2**63 - 1): None,
        },
    ),
    "short name": (
        program_names.normalize_program_name,
        {"Финансы / Finance": "Финансы", "Финансы (ОНЛАЙН)": "Финансы", "(online)": ""}
        | {"Право / Бизнес": "Право / Бизнес", "Право (Север)": "Право (Север)"},
    ),
    "match key": (
        program_names.match_key,
        {"38.04.01  Финансы (онлайн)": "финансы", "Право / Бизнес": "право"}
        | {"3D дизайн": "d дизайн"}
        | {"A (x) B (y) C": "a c", "A (x": "a (x", " 1 A": "1 a"},
    ),
}


def apply(spark, build_expr, cells):
    df = make_df(spark, "cell string", [(cell,) for cell in cells]).repartition(1)
    return dict(df.selectExpr("cell", build_expr("cell")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", EXAMPLES)
def test_expressions_return_expected_values(spark, set_options, name, ansi):
    set_options({"spark.sql.ansi.enabled": ansi})
    build_expr, expected = EXAMPLES[name]
    assert apply(spark, build_expr, [*expected, None]) == expected | {None: None}


def test_is_total_row_requires_whole_word_prefix(spark):
    expected = {"ИТОГО: 5": True, "Всего": True, "Итоговый проект": False, None: False}
    assert apply(spark, program_names.is_total_row, expected) == expected


def test_placeholder_dates_are_deterministic_and_cover_range(spark):
    build_expr = partial(
        dates.placeholder_date, first=date(2025, 6, 20), last=date(2025, 6, 29)
    )
    keys = [f"K{n}" for n in range(300)]
    dates_by_key = apply(spark, build_expr, keys)
    assert dates_by_key == apply(spark, build_expr, reversed(keys))
    assert set(dates_by_key.values()) == {date(2025, 6, day) for day in range(20, 30)}


def test_quoted_literals_and_identifiers_round_trip(spark):
    raw_text = "it's a `back\\slash`\n"
    row = spark.sql(
        f"SELECT {text.sql_literal(raw_text)} AS {text.quote_identifier(raw_text)}"
    ).first()
    assert row.asDict() == {raw_text: raw_text}


NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.fixture(scope="module")
def near_numerals():
    rng = random.Random(0)
    symbols = "0123456789" * 2 + "00..,,ee+-- d"
    return {"".join(rng.choices(symbols, k=rng.randint(1, 8))) for _ in range(4_000)}


def test_decimals_match_python_reference(spark, near_numerals):
    def parse(cell):
        cell = cell.replace(" ", "").replace(",", ".")
        if not NUMBER_PATTERN.fullmatch(cell) or abs(float(cell)) > 1e17:
            return None
        value = Decimal(cell).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return value if abs(value) < 10**16 else None

    actual = apply(spark, master_amount, near_numerals)
    assert actual == {cell: parse(cell) for cell in near_numerals}


def test_application_numbers_match_python_reference(spark, near_numerals):
    def parse(cell):
        cell = cell.strip()
        if re.fullmatch("00-[0-9]+", cell):
            return "00-" + cell[3:].zfill(9)
        if NUMBER_PATTERN.fullmatch(cell) and math.isfinite(float(cell)):
            return "00-" + str(math.trunc(float(cell))).zfill(9)
        return cell or None

    actual = apply(spark, identifiers.normalize_application_number, near_numerals)
    assert actual == {cell: parse(cell) for cell in near_numerals}
    has_number = apply(
        spark, identifiers.has_application_number, [*near_numerals, None]
    )
    assert has_number == {cell: actual.get(cell) is not None for cell in has_number}
