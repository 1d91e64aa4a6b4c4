"""The bachelor dimensions: applicants, programs and admission criteria."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators.contest import SurvivorshipRule
from matricula.operators.dedup import union_tables
from matricula.operators.joins import lookup_join
from matricula.plans.bachelor.spelling import respelled
from matricula.plans.bachelor.typed import RECORD_TABLES, Records
from matricula.plans.members import DimensionLoader
from matricula.plans.staging import get_arrival_columns
from matricula.plans.star import Dimension
from matricula.scratch import materialize

# A program is identified by its name, field of study and campus. The last two are nullable.
PROGRAM_KEY = ("program", "specialization", "city")

APPLICANTS = Dimension(
    "bak/dim_applicants", "applicant_id", ("code_applicant",), bucketed=True
)
PROGRAMS = Dimension("bak/dim_programs", "program_id", PROGRAM_KEY)
CRITERIA = Dimension("bak/dim_criteria", "criteria_id", ("scep",))

_PERSONAL_COLUMNS = ("full_name", "city", "uniq_code")


def _applicant_candidates(*records: DataFrame) -> DataFrame:
    candidates = union_tables(records, rank_column="source").filter(
        "code_applicant IS NOT NULL"
    )
    return candidates.select(
        "code_applicant", *_PERSONAL_COLUMNS, "source", *get_arrival_columns(candidates)
    )


_APPLICANT_SURVIVORSHIP = SurvivorshipRule(
    APPLICANTS.key, _PERSONAL_COLUMNS, _applicant_candidates
)
APPLICANT_LOADER = DimensionLoader(APPLICANTS, _APPLICANT_SURVIVORSHIP, RECORD_TABLES)


def applicants(records: Records) -> DataFrame:
    """Return one source row per applicant: the latest contract, else score, else application.

    Scores have no `uniq_code`, so it is null for an applicant with scores but no contract.
    """
    return _APPLICANT_SURVIVORSHIP.members(*records)


def program_uses(records: Records) -> DataFrame:
    """Count each program spelling across the three tables, including rows without an applicant.

    The small result is materialized because both the spelling map and the dimension read it.
    """
    program_keys = union_tables(df.select(*PROGRAM_KEY) for df in records)
    return materialize(
        program_keys.groupBy(*PROGRAM_KEY).agg(F.count("*").alias("uses")),
        "program-uses",
    )


def programs(usage_counts: DataFrame, spelling_map: DataFrame) -> DataFrame:
    """Return the distinct programs from `program_uses`, normalized to their canonical spelling."""
    return (
        respelled(usage_counts.filter("program IS NOT NULL"), spelling_map)
        .select(*PROGRAM_KEY)
        .distinct()
    )


def criteria(typed_criteria: DataFrame, dim_programs: DataFrame) -> DataFrame:
    """Join criteria to programs by name, dropping criteria that match no program.

    A name that matches programs on several campuses is flagged `ambiguous` and gets the lowest id.
    """
    programs_by_name = dim_programs.groupBy(F.col("program").alias("program_name")).agg(
        F.count("*").alias("candidates"),
        F.min(F.struct("program_id", "specialization", "city")).alias("first"),
    )
    return lookup_join(
        typed_criteria, programs_by_name, ["program_name"], "inner"
    ).selectExpr(
        "scep",
        "direction",
        "program_name",
        "criteria_value",
        "candidates",
        "candidates > 1 AS ambiguous",
        "first.*",
    )
