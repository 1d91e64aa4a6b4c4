"""The master dimensions: applicants, programs, criteria and seat plans."""

from pyspark.sql import DataFrame

from matricula.functions.program_names import (
    is_total_row,
    match_key,
    normalize_program_name,
)
from matricula.operators.contest import SurvivorshipRule
from matricula.operators.dedup import union_tables
from matricula.plans.master import typed
from matricula.plans.members import DimensionLoader
from matricula.plans.star import Dimension

APPLICANTS = Dimension(
    "mag/dim_applicants", "applicant_id", ("applicant_code",), bucketed=True
)
PROGRAMS = Dimension("mag/dim_programs", "program_id", ("program_name",))
CRITERIA = Dimension(
    "mag/dim_criteria", "dim_criteria_id", ("program_name", "criteria_id")
)
PLANS = Dimension("mag/dim_plans", "plan_id", ("program_name",))

_SEAT_COLUMNS = ("budget_seats", "contract_seats")


def _applicant_candidates(contracts: DataFrame) -> DataFrame:
    valid_df = contracts.filter("applicant_code IS NOT NULL")
    return valid_df.selectExpr(
        "applicant_code", "applicant_name AS full_name", "email", "code"
    )


def _program_candidates(
    contracts: DataFrame, typed_criteria: DataFrame, plan: DataFrame
) -> DataFrame:
    """Union program candidates, correcting the swapped program and specialization in contracts."""
    contract_programs = contracts.filter("specialization IS NOT NULL").selectExpr(
        f"{normalize_program_name('specialization')} AS program_name",
        "program_name AS specialization",
        "faculty",
        "code",
    )
    candidates = union_tables(
        [
            contract_programs,
            _select_program_rows(typed_criteria),
            _select_program_rows(plan),
        ],
        "source",
    )
    return candidates.select(
        "program_name", "specialization", "faculty", "source", "code"
    )


def _criteria_candidates(typed_criteria: DataFrame) -> DataFrame:
    return _select_program_rows(typed_criteria, "criteria_id")


def _plan_candidates(plan: DataFrame) -> DataFrame:
    return _select_program_rows(plan, *_SEAT_COLUMNS, "program_name AS long_name")


_APPLICANT_SURVIVORSHIP = SurvivorshipRule(
    APPLICANTS.key, ("full_name", "email"), _applicant_candidates
)
_PROGRAM_SURVIVORSHIP = SurvivorshipRule(
    PROGRAMS.key, ("specialization", "faculty"), _program_candidates, lowest_wins=True
)
_CRITERIA_SURVIVORSHIP = SurvivorshipRule(CRITERIA.key, (), _criteria_candidates)
_PLAN_SURVIVORSHIP = SurvivorshipRule(PLANS.key, _SEAT_COLUMNS, _plan_candidates)

DIMENSION_LOADERS = (
    DimensionLoader(APPLICANTS, _APPLICANT_SURVIVORSHIP, [typed.CONTRACTS]),
    DimensionLoader(
        PROGRAMS, _PROGRAM_SURVIVORSHIP, [typed.CONTRACTS, typed.CRITERIA, typed.PLAN]
    ),
    DimensionLoader(CRITERIA, _CRITERIA_SURVIVORSHIP, [typed.CRITERIA]),
    DimensionLoader(PLANS, _PLAN_SURVIVORSHIP, [typed.PLAN]),
)


def applicants(contracts: DataFrame) -> DataFrame:
    """Return each applicant's name and email, both from the contract with the highest code."""
    return _APPLICANT_SURVIVORSHIP.members(contracts)


def programs(
    contracts: DataFrame, typed_criteria: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return each normalized program name with attributes from its lowest-code contract, if any."""
    return _PROGRAM_SURVIVORSHIP.members(contracts, typed_criteria, plan)


def criteria(typed_criteria: DataFrame) -> DataFrame:
    """Return the distinct score requirements for each program."""
    return _CRITERIA_SURVIVORSHIP.members(typed_criteria)


def build_plans(plan: DataFrame) -> DataFrame:
    """Return the seat counts for each normalized program name.

    Duplicates resolve to the row whose original name sorts last; seats are not summed.
    """
    return _PLAN_SURVIVORSHIP.members(plan)


def get_program_name_variants(
    contracts: DataFrame, typed_criteria: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return each distinct program name with its normalized name, total-row flag and match key."""
    names = union_tables(
        [
            contracts.selectExpr("specialization AS name"),
            typed_criteria.selectExpr("program_name AS name"),
            plan.selectExpr("program_name AS name"),
        ]
    )
    return (
        names.distinct()
        .filter("name IS NOT NULL")
        .selectExpr(
            "name",
            f"{normalize_program_name('name')} AS short_name",
            f"{is_total_row('name')} AS is_total",
            f"{match_key('name')} AS match_key",
        )
    )


def _select_program_rows(sheet_df: DataFrame, *columns: str) -> DataFrame:
    """Drop total rows from a manually maintained sheet and normalize its program names."""
    detail_df = sheet_df.filter(f"NOT {is_total_row('program_name')}")
    return detail_df.selectExpr(
        f"{normalize_program_name('program_name')} AS program_name", *columns
    )
