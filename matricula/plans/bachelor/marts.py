"""Bachelor views and reports. Each can run on any subset of its fact and dimension rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.identifiers import (
    format_application_number,
    parse_person_number,
)
from matricula.functions.text import sql_literal_list
from matricula.operators.bloom import BloomFilter
from matricula.operators.dedup import union_tables
from matricula.operators.history import get_current_versions
from matricula.operators.joins import can_broadcast, left_join_many_to_many, lookup_join
from matricula.operators.pivot import pack_by_position, unpack_positions
from matricula.plans.bachelor.dimensions import APPLICANTS, PROGRAM_KEY, PROGRAMS
from matricula.plans.bachelor.facts import APPLICATIONS, CONTRACTS, SCORES
from matricula.plans.bachelor.typed import Records
from matricula.plans.sql_views import View
from matricula.plans.star import Fact

# Payment statuses that indicate a fully paid contract.
PAID_STATUSES = ("Оплачен", "Оплачен по квитанциям")

# The student mart shows this many ranked choices, each as five columns with these prefixes.
MAX_CHOICES = 20
_CHOICE_COLUMNS = {
    "city": "city_p",
    "specialization": "spec_p",
    "program": "prog_p",
    "rank2": "score_p",
    "payment_status": "pay_status_p",
}

_CHOICE_KEY = ("code_applicant", *PROGRAM_KEY, "priority")
_APPLICANT_JOIN_SQL = (
    "LEFT JOIN {applicants} AS a ON f.code_applicant <=> a.code_applicant"
)


def _build_current_view(name: str, fact: Fact, first: str, last: str) -> View:
    """Build a view of current fact versions with the applicant's name and city (not the campus)."""
    query = f"""SELECT {first},
           f.code_applicant, a.full_name, a.city, program, specialization, priority,
           {last}, valid_from AS load_date
    FROM {{fact}} AS f {_APPLICANT_JOIN_SQL}
    WHERE is_current"""
    return View(name, {"fact": fact, "applicants": APPLICANTS}, query)


# Current applications with their applicant and program.
application_view = _build_current_view(
    "v_bak_applications", APPLICATIONS, "app_id", "sspvo_status, reg_number"
)

# Current contracts with their applicant, program, payment status and total.
contract_view = _build_current_view(
    "v_bak_contracts",
    CONTRACTS,
    "dogovor, contract_date",
    """payment_status, admission_plan, ege, bvi, individual_achievements, total,
           name_parent, number_parent""",
)

# Current exam results with their applicant and program, without the tie-breaking ranks.
score_view = _build_current_view(
    "v_bak_scores",
    SCORES,
    "nomer",
    "score_without_vi, all_vi_passed, rank1, rank2, rank3, rank4, rank5, rank6, rank13",
)

# Every version of every contract, ordered by contract and date.
contract_history = View(
    "v_bak_contract_history",
    {"contracts": CONTRACTS, "applicants": APPLICANTS},
    f"""SELECT dogovor, contract_date, f.code_applicant, a.full_name, program, payment_status,
           total, valid_from, valid_to, is_current
    FROM {{contracts}} AS f {_APPLICANT_JOIN_SQL}
    ORDER BY dogovor, valid_from, valid_to NULLS LAST""",
)

# The count, sum and mean of current contract totals by program, campus and payment status.
payment_summary = View(
    "v_bak_payment_summary",
    {"contracts": CONTRACTS},
    """SELECT program, specialization, city, payment_status, count(*) AS contracts,
           sum(CAST(total AS DECIMAL(38, 2))) AS total_sum,
           try_divide(double(sum(CAST(total AS DECIMAL(38, 2)))), count(total)) AS avg_sum
    FROM {contracts} WHERE is_current
    GROUP BY program, specialization, city, payment_status""",
)

# Applicant count, contract count and total score range per program, including empty programs. The
# facts are unioned rather than joined to avoid join fan-out. The mean is computed in hundredths
# with integer division to avoid double rounding, since Spark's average is already rounded.
admission_stats = View(
    "v_bak_admission_stats",
    {
        "applications": APPLICATIONS,
        "scores": SCORES,
        "contracts": CONTRACTS,
        "programs": PROGRAMS,
    },
    """SELECT program, specialization, city,
           count(DISTINCT code_applicant) AS applicants,
           count(dogovor) AS contracts,
           min(rank2) AS best_rank2,
           max(rank2) AS worst_rank2,
           CAST(
               (abs(sum(rank2)) * 200 + count(rank2)) DIV nullif(2 * count(rank2), 0)
               * if(sum(rank2) < 0, -0.01, 0.01) AS DECIMAL(10, 2)
           ) AS avg_rank2
    FROM (
        SELECT program, specialization, city, NULL AS code_applicant, NULL AS rank2, NULL AS dogovor
        FROM {programs}
        UNION ALL SELECT program, specialization, city, code_applicant, NULL, NULL
        FROM {applications} WHERE is_current
        UNION ALL SELECT program, specialization, city, NULL, rank2, NULL
        FROM {scores} WHERE is_current
        UNION ALL SELECT program, specialization, city, NULL, NULL, dogovor
        FROM {contracts} WHERE is_current
    )
    GROUP BY program, specialization, city""",
)

VIEWS = (
    application_view,
    contract_view,
    score_view,
    payment_summary,
    admission_stats,
    contract_history,
)


def admission_funnel(facts: Records) -> DataFrame:
    """Count applicants per program at each cumulative stage: applied, passed, contracted, paid."""
    group_keys = ("program", "code_applicant")
    paid_expr = f"payment_status IN ({sql_literal_list(PAID_STATUSES)}) AS paid"
    milestones = union_tables(
        [
            get_current_versions(facts.applications).selectExpr(
                *group_keys, "true AS applied"
            ),
            get_current_versions(facts.scores).selectExpr(
                *group_keys, "all_vi_passed AS passed"
            ),
            get_current_versions(facts.contracts).selectExpr(
                *group_keys, "true AS contracted", paid_expr
            ),
        ]
    )
    stages = ["applied", "passed", "contracted", "paid"]
    stage_flags = milestones.groupBy(*group_keys).agg(
        *(F.bool_or(stage).alias(stage) for stage in stages)
    )
    count_exprs = [
        f"count_if({' AND '.join(stages[: n + 1])}) AS {s}"
        for n, s in enumerate(stages)
    ]
    return (
        stage_flags.filter("applied").groupBy("program").agg(*map(F.expr, count_exprs))
    )


def _get_current_choices(facts: Records) -> DataFrame:
    """Return each choice that has a current application, with its score and payment status."""
    combined_facts = union_tables(
        [
            get_current_versions(facts.applications).selectExpr(
                *_CHOICE_KEY, "true AS applied"
            ),
            get_current_versions(facts.scores).select(*_CHOICE_KEY, "rank2"),
            get_current_versions(facts.contracts).select(
                *_CHOICE_KEY, "payment_status"
            ),
        ]
    )
    return (
        combined_facts.groupBy(*_CHOICE_KEY)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("applied", "rank2", "payment_status")
            )
        )
        .filter("applied")
    )


def _pack_choices_by_person(choices: DataFrame) -> DataFrame:
    """Pack choices by national number, since a person who registered twice has two codes."""
    return pack_by_position(
        choices, "person", "priority", list(_CHOICE_COLUMNS), MAX_CHOICES
    )


def ranked_choices(facts: Records) -> DataFrame:
    """One row per person number, with five columns for each of the first twenty priorities.

    The number is the one on the application itself; placeholders below 1 name nobody. Where two
    choices share a priority, each cell is the greater of the two on its own.
    """
    person_expr = f"{parse_person_number('uniq_code')} AS person"
    applications = (
        get_current_versions(facts.applications)
        .selectExpr(*_CHOICE_KEY, person_expr)
        .filter("person >= 1")
    )
    packed_choices = _pack_choices_by_person(
        lookup_join(applications, _get_current_choices(facts), _CHOICE_KEY, "inner")
    )
    return unpack_positions(packed_choices, _CHOICE_COLUMNS, MAX_CHOICES)


def enriched_students(facts: Records, applicants: DataFrame) -> DataFrame:
    """Enrich each current contract with the ranked choices of all codes sharing its person number.

    `id_application` comes from the application with the same program and priority. A contract
    yields one row per matching application, or one row with a null `id_application` if none match.
    """
    people = applicants.selectExpr(
        "code_applicant",
        "full_name",
        "uniq_code",
        f"{parse_person_number('uniq_code')} AS person",
    )
    applications = (
        get_current_versions(facts.applications)
        .filter("priority IS NOT NULL")
        .selectExpr(
            *_CHOICE_KEY, f"{format_application_number('app_id')} AS id_application"
        )
    )
    contracts = get_current_versions(facts.contracts).drop(
        "full_name", "uniq_code", "id_application"
    )
    person_numbers = people.select("code_applicant", "person").dropna()
    if not can_broadcast(facts.applications):
        # Most applications and people have no contract, so filter them out before the shuffle.
        applications = BloomFilter.stored(contracts, _CHOICE_KEY).possible(applications)
        contract_holders = BloomFilter.packed(contracts, "code_applicant").possible(
            person_numbers
        )
        related_applicants = BloomFilter.packed(contract_holders, "person").possible(
            person_numbers
        )
        applicant_filter = BloomFilter.stored(related_applicants, ["code_applicant"])
        facts = facts.map(applicant_filter.possible)
        person_numbers = applicant_filter.possible(person_numbers)
    enriched_contracts = lookup_join(
        left_join_many_to_many(contracts, applications, _CHOICE_KEY),
        people,
        ["code_applicant"],
    )
    packed_choices = _pack_choices_by_person(
        lookup_join(
            _get_current_choices(facts), person_numbers, ["code_applicant"], "inner"
        )
    )
    students = lookup_join(enriched_contracts, packed_choices, ["person"]).select(
        "dogovor",
        "contract_date",
        "full_name",
        "code_applicant",
        "uniq_code",
        "city",
        "program",
        "specialization",
        "priority",
        "id_application",
        "admission_plan",
        "payment_status",
        "name_parent",
        "number_parent",
        "bvi",
        "ege",
        "individual_achievements",
        "total",
        "packed",
    )
    return unpack_positions(students, _CHOICE_COLUMNS, MAX_CHOICES)
