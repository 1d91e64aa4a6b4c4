"""Typed master tables. Their parsing rules intentionally differ from the bachelor ones."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from matricula.functions.dates import parse_day_first_date
from matricula.functions.identifiers import (
    parse_payment_number,
    extract_application_number,
)
from matricula.functions.numbers import (
    YES_NO_TRUE_FALSE,
    parse_boolean,
    parse_spaced_decimal,
    parse_truncated_integer,
)
from matricula.functions.text import trim_text
from matricula.plans.typed import TypedTable
from matricula.sources import exports

_parse_amount = partial(parse_spaced_decimal, precision=20, scale=4)
_parse_flag = partial(parse_boolean, words=YES_NO_TRUE_FALSE)

# Despite the names, `specialization` holds the program and `program_name` the field of study.
CONTRACTS = TypedTable(
    exports.MAG_CONTRACTS,
    key=("code",),
    rules={
        "code": trim_text,
        "has_files": _parse_flag,
        "is_active": parse_truncated_integer,
        "contract_code": trim_text,
        "applicant_code": trim_text,
        "payment_status": trim_text,
        "applicant_name": trim_text,
        "contract_date": parse_day_first_date,
        "source": trim_text,
        "city": trim_text,
        "specialization": trim_text,
        "faculty": trim_text,
        "program_name": trim_text,
        "application_id": extract_application_number,
        "application_text": trim_text,
        "contract_index": trim_text,
        "has_errors": _parse_flag,
        "submission_type": trim_text,
        "payment_method": trim_text,
        "party_count": parse_truncated_integer,
        "customer_type": trim_text,
        "ip_status": trim_text,
        "start_date": parse_day_first_date,
        "end_date": parse_day_first_date,
        "comments": trim_text,
        "responsible": trim_text,
        "discount_percent": _parse_amount,
        "link": trim_text,
        "semester_cost": _parse_amount,
        "total_sum": _parse_amount,
        "customer_name": trim_text,
        "customer_email": trim_text,
        "email": trim_text,
    },
    sources={"code": "contract_code", "application_id": "application_text"},
    last_spelling_wins=True,
)

SCHEDULES = TypedTable(
    exports.MAG_SCHEDULES,
    key=("schedule_code",),
    rules={
        "schedule_code": lambda expr: expr,
        "owner": trim_text,
        "semester_cost": _parse_amount,
        "applicant_name": trim_text,
        "applicant_code": trim_text,
        "discount_text": trim_text,
        "discount_value": _parse_amount,
        "payment_status": trim_text,
        "reg_number": trim_text,
        "discount_percent": _parse_amount,
    },
)

PAYMENTS = TypedTable(
    exports.MAG_PAYMENTS,
    key=("payment_id",),
    rules={
        "payment_id": parse_payment_number,
        "deletion_mark": _parse_flag,
        "payment_date_upload": parse_day_first_date,
        "payment_amount": _parse_amount,
        "contract_code": trim_text,
        "payment_name": trim_text,
        "specialization": trim_text,
        "applicant_code": trim_text,
        "has_security_payment": _parse_flag,
        "applicant_name": trim_text,
        "payment_date": parse_day_first_date,
        "comments": trim_text,
        "payment_type": trim_text,
        "responsible": trim_text,
    },
    sources={
        "contract_code": "contract_code_ref",
        "specialization": "specialization_payment",
        "comments": "payment_comments",
        "responsible": "payment_responsible",
    },
    last_spelling_wins=True,
)

# Despite its name, `criteria_id` holds the score that a program requires.
CRITERIA = TypedTable(
    exports.MAG_CRITERIA,
    key=("program_name", "criteria_id"),
    rules={"program_name": trim_text, "criteria_id": parse_truncated_integer},
    is_sheet=True,
)

PLAN = TypedTable(
    exports.MAG_PLAN,
    key=("program_name",),
    rules={
        "program_name": trim_text,
        "budget_seats": parse_truncated_integer,
        "contract_seats": parse_truncated_integer,
    },
    last_spelling_wins=True,
    is_sheet=True,
)

TABLES = (CONTRACTS, SCHEDULES, PAYMENTS, CRITERIA, PLAN)


class TypedFrames(NamedTuple):
    """DataFrames for the five typed tables, in the order of `TABLES`."""

    contracts: DataFrame
    schedules: DataFrame
    payments: DataFrame
    criteria: DataFrame
    plan: DataFrame
