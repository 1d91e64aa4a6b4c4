"""Versioned master fact tables, which reference the dimensions by natural key."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.program_names import normalize_program_name
from matricula.operators.joins import with_key_in, anti_join
from matricula.plans.star import Fact
from matricula.sources.warehouse import Warehouse

_IS_COMPLETE_CONTRACT = "applicant_code IS NOT NULL AND specialization IS NOT NULL"

CONTRACTS = Fact(
    "mag/fact_contracts",
    id_column="contract_id",
    key="ods_contract_code",
    attributes=(
        "applicant_code",
        "program_name",
        "application_id",
        "contract_date",
        "has_files",
        "is_active",
        "payment_status",
        "discount_percent",
        "semester_cost",
        "total_sum",
    ),
    tracked=("payment_status", "discount_percent", "semester_cost"),
    subject=("applicant_code",),
)

SCHEDULES = Fact(
    "mag/fact_schedules",
    id_column="fact_schedule_id",
    key="schedule_code",
    attributes=("applicant_code", "owner", "discount_value", "payment_status"),
    tracked=("discount_value", "payment_status"),
    subject=("applicant_code",),
)

PAYMENTS = Fact(
    "mag/fact_payments",
    id_column="fact_payment_id",
    key="payment_id",
    attributes=(
        "applicant_code",
        "contract_code",
        "payment_date",
        "payment_amount",
        "payment_name",
        "has_security_payment",
    ),
    tracked=("payment_amount",),
    subject=("applicant_code",),
)

FACTS = (CONTRACTS, SCHEDULES, PAYMENTS)


def contract_offers(contracts: DataFrame) -> DataFrame:
    """Return typed contracts that have an applicant and a program, using the fact's column names."""
    complete_df = contracts.filter(_IS_COMPLETE_CONTRACT).withColumnRenamed(
        "code", CONTRACTS.key
    )
    return complete_df.withColumn(
        "program_name", F.expr(normalize_program_name("specialization"))
    )


def quarantine_incomplete(
    warehouse: Warehouse, contracts: DataFrame, day: date
) -> None:
    """Quarantine the contracts that `contract_offers` drops for a missing applicant or program."""
    incomplete_df = contracts.filter(
        f"NOT ({_IS_COMPLETE_CONTRACT})"
    ).withColumnRenamed("code", CONTRACTS.key)
    reason = "if(applicant_code IS NULL, 'no applicant', 'no program')"
    CONTRACTS.set_aside(warehouse, incomplete_df, reason, day)


def get_applicant_fact_rows(
    fact: Fact, typed_df: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Return the typed schedules or payments of known applicants, with the key cast to string."""
    return prepare_fact_rows(
        fact, with_key_in(typed_df, applicants, ["applicant_code"])
    )


def prepare_fact_rows(fact: Fact, matched_df: DataFrame) -> DataFrame:
    """Cast the fact key to string for rows already matched to a known applicant."""
    return matched_df.withColumn(fact.key, F.col(fact.key).cast("string"))


def quarantine_orphans(
    warehouse: Warehouse,
    fact: Fact,
    typed_df: DataFrame,
    applicants: DataFrame,
    day: date,
) -> None:
    """Quarantine the rows that `get_applicant_fact_rows` filters out."""
    write_orphans_to_quarantine(
        warehouse, fact, anti_join(typed_df, applicants, ["applicant_code"]), day
    )


def write_orphans_to_quarantine(
    warehouse: Warehouse, fact: Fact, orphans: DataFrame, day: date
) -> None:
    """Quarantine rows already identified as having a null or unknown applicant."""
    reason = "if(applicant_code IS NULL, 'no applicant', 'unknown applicant')"
    fact.set_aside(warehouse, orphans, reason, day)
