"""Typed bachelor tables, deduplicated by keeping the first row for each cleaned key."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.dates import parse_day_or_year_first_date, placeholder_date
from matricula.functions.identifiers import (
    normalize_application_number,
    has_application_number,
)
from matricula.functions.numbers import (
    YES_NO,
    parse_boolean,
    parse_whitespace_decimal,
    parse_integer,
)
from matricula.functions.similarity import find_closest_term, correct_spelling
from matricula.functions.text import sanitize_text
from matricula.plans.typed import TypedTable
from matricula.sources import exports

# Canonical payment statuses: paid by receipts, awaiting payment, paid, partly paid. A value is
# corrected to the closest status if their similarity is at least STATUS_CUTOFF.
PAYMENT_STATUSES = (
    "Оплачен по квитанциям",
    "Ожидает оплаты",
    "Оплачен",
    "Оплачен частично",
)
STATUS_CUTOFF = 0.75

# The contract signing period. Contracts without a parseable date get a placeholder in this range.
SIGNING_PERIOD = (date(2025, 6, 20), date(2025, 8, 3))

RANK_COLUMNS = tuple(f"rank{n}" for n in range(1, 14))

_clean_code = partial(sanitize_text, limit=50)
_clean_label = partial(sanitize_text, limit=100)


class Records(NamedTuple):
    """The three tables that describe applicants' choices, at any stage of the load."""

    applications: DataFrame
    scores: DataFrame
    contracts: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Records":
        return Records(*map(transform, self))


def _repair_contracts(contracts: DataFrame) -> DataFrame:
    fallback_date = F.expr(placeholder_date("dogovor", *SIGNING_PERIOD))
    return contracts.withColumns(
        {
            "contract_date": F.coalesce("given_date", fallback_date),
            "payment_status": correct_spelling(
                F.col("payment_status"), PAYMENT_STATUSES, STATUS_CUTOFF
            ),
        }
    )


APPLICATIONS = TypedTable(
    exports.BAK_APPLICATIONS,
    key=("app_id",),
    rules={
        "app_id": normalize_application_number,
        "full_name": sanitize_text,
        "code_applicant": _clean_code,
        "city": _clean_label,
        "specialization": sanitize_text,
        "program": sanitize_text,
        "priority": parse_integer,
        "reg_number": _clean_code,
        "uniq_code": sanitize_text,
        "sspvo_status": sanitize_text,
    },
    sources={"app_id": "id"},
    key_test=has_application_number("id"),
)

SCORES = TypedTable(
    exports.BAK_SCORES,
    key=("nomer",),
    rules={
        "nomer": _clean_code,
        "full_name": sanitize_text,
        "code_applicant": _clean_code,
        "city": _clean_label,
        "specialization": sanitize_text,
        "program": sanitize_text,
        "priority": parse_integer,
        "score_without_vi": parse_integer,
        "all_vi_passed": partial(parse_boolean, words=YES_NO),
        **dict.fromkeys(
            RANK_COLUMNS, partial(parse_whitespace_decimal, precision=10, scale=4)
        ),
    },
)

CONTRACTS = TypedTable(
    exports.BAK_CONTRACTS,
    key=("dogovor",),
    rules={
        "dogovor": _clean_code,
        "given_date": parse_day_or_year_first_date,
        "contract_date": parse_day_or_year_first_date,
        "full_name": sanitize_text,
        "code_applicant": _clean_code,
        "uniq_code": sanitize_text,
        "city": _clean_label,
        "specialization": sanitize_text,
        "program": sanitize_text,
        "id_application": normalize_application_number,
        "priority": parse_integer,
        "admission_plan": _clean_label,
        "payment_status": sanitize_text,
        "name_parent": sanitize_text,
        "number_parent": _clean_code,
        "bvi": _clean_code,
        "ege": parse_integer,
        "individual_achievements": parse_integer,
        "total": partial(parse_whitespace_decimal, precision=14, scale=2),
    },
    sources={"given_date": "contract_date"},
    finish=_repair_contracts,
)

CRITERIA = TypedTable(
    exports.BAK_CRITERIA,
    key=("scep",),
    rules={
        "scep": _clean_code,
        "direction": sanitize_text,
        "program_name": sanitize_text,
        "criteria_value": sanitize_text,
    },
    is_sheet=True,
)

RECORD_TABLES = (APPLICATIONS, SCORES, CONTRACTS)


def audit_status_spellings(raw_contracts: DataFrame) -> DataFrame:
    """Return each distinct payment status spelling and its correction, for manual review.

    Review is needed because fuzzy matching can invert the meaning: 'Неоплачен' becomes 'Оплачен'.
    """
    return (
        raw_contracts.groupBy(F.expr(f"{sanitize_text('payment_status')} AS value"))
        .agg(F.count("*").alias("row_count"))
        .filter("value IS NOT NULL")
        .withColumn("match", find_closest_term("value", PAYMENT_STATUSES))
        .selectExpr(
            "value",
            "row_count",
            "match.closest",
            "match.similarity",
            f"if(match.similarity >= {STATUS_CUTOFF}D, match.closest, value) AS snapped",
        )
    )
