"""The versioned bachelor fact tables.

Each fact stores the applicant and program natural keys alongside their surrogate ids. These keys
are immutable, compress well in Parquet, and let the marts avoid a join on a skewed program id.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from matricula.operators.joins import can_broadcast, lookup_join
from matricula.plans.bachelor.dimensions import PROGRAM_KEY
from matricula.plans.bachelor.typed import RANK_COLUMNS, Records
from matricula.plans.star import Fact
from matricula.session import run_concurrently
from matricula.sources.warehouse import Warehouse

_FOREIGN_KEY_COLUMNS = ("applicant_id", "program_id")
_APPLICANT_PROGRAM_COLUMNS = ("code_applicant", "program")
_CHOICE_COLUMNS = ("code_applicant", *PROGRAM_KEY, "priority")
_HAS_LOOKUP_KEYS = "code_applicant IS NOT NULL AND program IS NOT NULL"

APPLICATIONS = Fact(
    "bak/fact_applications",
    id_column="version_id",
    key="app_id",
    attributes=(*_CHOICE_COLUMNS, "reg_number", "uniq_code", "sspvo_status"),
    tracked=("sspvo_status", "priority"),
    links=_FOREIGN_KEY_COLUMNS,
    subject=_APPLICANT_PROGRAM_COLUMNS,
)

SCORES = Fact(
    "bak/fact_scores",
    id_column="version_id",
    key="nomer",
    attributes=(*_CHOICE_COLUMNS, "score_without_vi", "all_vi_passed", *RANK_COLUMNS),
    tracked=("rank2", "rank3", "rank4", "rank5", "rank6"),
    links=_FOREIGN_KEY_COLUMNS,
    subject=_APPLICANT_PROGRAM_COLUMNS,
)

CONTRACTS = Fact(
    "bak/fact_contracts",
    id_column="version_id",
    key="dogovor",
    attributes=(
        *_CHOICE_COLUMNS,
        "contract_date",
        "id_application",
        "admission_plan",
        "payment_status",
        "name_parent",
        "number_parent",
        "bvi",
        "ege",
        "individual_achievements",
        "total",
        "uniq_code",
    ),
    tracked=("payment_status", "total"),
    links=_FOREIGN_KEY_COLUMNS,
    subject=_APPLICANT_PROGRAM_COLUMNS,
)

# Must match the field order of `Records`.
FACTS = (APPLICATIONS, SCORES, CONTRACTS)


def offers(typed_df: DataFrame) -> DataFrame:
    """Return the typed rows eligible for a fact table: those with an applicant and a program."""
    return typed_df.filter(_HAS_LOOKUP_KEYS)


def load_facts(
    warehouse: Warehouse,
    normalized_records: Records,
    applicants: DataFrame,
    programs: DataFrame,
    day: date,
    bucketed_records: Records | None = None,
) -> None:
    """Version the three facts as of `day`, and quarantine rows missing an applicant or a program.

    `bucketed_records` are the same rows before spelling normalization, if they are bucketed by
    their unique key. A join to a large applicant dimension then shuffles only keys, not full rows.
    """

    def write_fact(fact: Fact, warehouse: Warehouse, resolved: DataFrame) -> None:
        if bucketed_records is None:
            fact.load(warehouse, resolved, day)
        else:
            fact.load_from(
                warehouse, bucketed_records[FACTS.index(fact)], resolved, day
            )

    _store(
        write_fact,
        warehouse,
        normalized_records,
        applicants,
        programs,
        day,
        bucketed_records,
    )


def initialize_facts(
    warehouse: Warehouse,
    normalized_records: Records,
    applicants: DataFrame,
    programs: DataFrame,
    day: date,
) -> None:
    """Like `load_facts`, but build the facts from scratch, each row valid from its load date."""
    _store(Fact.start, warehouse, normalized_records, applicants, programs, day)


def _store(
    write_fact: Callable[[Fact, Warehouse, DataFrame], None],
    warehouse: Warehouse,
    normalized_records: Records,
    applicants: DataFrame,
    programs: DataFrame,
    day: date,
    bucketed_records: Records | None = None,
) -> None:
    """Resolve surrogate ids, write the facts and quarantine rows with missing lookup keys.

    The dimensions are built from these same rows, so both ids resolve for every eligible row.
    """
    applicant_ids = applicants.select("code_applicant", "applicant_id")
    program_ids = programs.select(*PROGRAM_KEY, "program_id")

    def resolve_and_write(fact: Fact, df: DataFrame) -> None:
        resolved = lookup_join(offers(df), program_ids, PROGRAM_KEY, "inner")
        if bucketed_records is None or can_broadcast(applicant_ids):
            resolved = lookup_join(resolved, applicant_ids, ["code_applicant"], "inner")
        else:
            applicant_codes = bucketed_records[FACTS.index(fact)].select(
                fact.key, "code_applicant"
            )
            id_mapping = lookup_join(
                applicant_codes, applicant_ids, ["code_applicant"], "inner"
            )
            resolved = resolved.join(id_mapping.drop("code_applicant"), fact.key)
        write_fact(fact, warehouse, resolved)

    def quarantine_invalid_rows(fact: Fact, df: DataFrame) -> None:
        reason = "if(code_applicant IS NULL, 'no applicant', 'no program')"
        fact.set_aside(warehouse, df.filter(f"NOT ({_HAS_LOOKUP_KEYS})"), reason, day)

    jobs = product(
        (resolve_and_write, quarantine_invalid_rows), zip(FACTS, normalized_records)
    )
    run_concurrently(warehouse.spark, (partial(job, *args) for job, args in jobs))
