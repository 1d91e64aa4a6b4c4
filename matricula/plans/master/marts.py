"""The six master reporting views. Each can also be called on fact and dimension DataFrames.

Left joins keep fact rows with an unknown applicant, program or contract, with nulls in the joined
columns. The joins are null-safe, which lets Spark split skewed keys; see `joins.lookup_join`.
"""

from pyspark.sql import DataFrame

from matricula.plans.master import dimensions, facts
from matricula.plans.master.measures import money_or_zero
from matricula.plans.sql_views import View

# Default last payment date for an applicant with no payments.
_SENTINEL_DATE = "DATE '1900-01-01'"

_TABLES = {
    "contracts": facts.CONTRACTS,
    "schedules": facts.SCHEDULES,
    "payments": facts.PAYMENTS,
    "applicants": dimensions.APPLICANTS,
    "programs": dimensions.PROGRAMS,
    "plans": dimensions.PLANS,
}

# Aggregate payments before joining to avoid fan-out for applicants with many payments.
_PAYMENT_TOTALS_SQL = f"""(
        SELECT applicant_code, count(*) AS payments, sum({money_or_zero("payment_amount")}) AS paid,
               max(payment_date) AS last_paid_on
        FROM {{payments}} WHERE is_current GROUP BY applicant_code
    )"""


def _view(name: str, tables: str, query: str) -> View:
    return View(name, {table: _TABLES[table] for table in tables.split()}, query)


# Current contracts with their applicant and program.
contract_view = _view(
    "v_mag_contracts",
    "contracts applicants programs",
    """SELECT c.contract_id, c.ods_contract_code, c.application_id,
           a.applicant_id, c.applicant_code, a.full_name, a.email,
           g.program_id, c.program_name, g.specialization, g.faculty,
           c.payment_status, c.discount_percent, c.semester_cost, c.total_sum, c.has_files,
           c.is_active, c.valid_from, c.valid_to, c.is_current, c.valid_from AS load_date
    FROM {contracts} AS c
    LEFT JOIN {applicants} AS a ON c.applicant_code <=> a.applicant_code
    LEFT JOIN {programs} AS g ON c.program_name <=> g.program_name
    WHERE c.is_current""",
)

# Current payments with their applicant and the current version of the referenced contract.
payment_view = _view(
    "v_mag_payments",
    "payments contracts applicants programs",
    """SELECT p.fact_payment_id, p.payment_id, p.contract_code,
           a.applicant_id, p.applicant_code, a.full_name, c.program_name, g.specialization,
           p.payment_date, p.payment_amount, p.payment_name, p.has_security_payment,
           c.payment_status AS contract_status, c.discount_percent AS contract_discount,
           p.valid_from, p.valid_to, p.is_current, p.valid_from AS load_date
    FROM {payments} AS p
    LEFT JOIN {applicants} AS a ON p.applicant_code <=> a.applicant_code
    LEFT JOIN {contracts} AS c ON p.contract_code <=> c.ods_contract_code AND c.is_current
    LEFT JOIN {programs} AS g ON c.program_name <=> g.program_name
    WHERE p.is_current""",
)

# Applicants, contracts and revenue per program and payment status, with planned seats.
admission_stats = _view(
    "v_mag_admission_stats",
    "contracts programs plans",
    f"""SELECT g.program_id, c.program_name, g.specialization, g.faculty, c.payment_status,
           applicant_count, contract_count, total_revenue, avg_discount, total_semester_cost,
           s.budget_seats, s.contract_seats
    FROM (
        SELECT program_name, payment_status,
               count(DISTINCT applicant_code) AS applicant_count,
               count(*) AS contract_count,
               sum({money_or_zero("total_sum")}) AS total_revenue,
               zeroifnull(try_divide(
                   double(sum({money_or_zero("discount_percent")})), count(discount_percent)
               )) AS avg_discount,
               sum({money_or_zero("semester_cost")}) AS total_semester_cost
        FROM {{contracts}} WHERE is_current GROUP BY program_name, payment_status
    ) AS c
    LEFT JOIN {{programs}} AS g ON c.program_name <=> g.program_name
    LEFT JOIN {{plans}} AS s ON c.program_name <=> s.program_name""",
)

# All contract versions with their version number, applicant and program. The current version sorts
# last, even after a same-day change.
contract_history = _view(
    "v_mag_contract_history",
    "contracts applicants programs",
    """SELECT c.contract_id, c.ods_contract_code, c.application_id, c.applicant_code, a.full_name,
           c.program_name, g.specialization, g.faculty,
           c.payment_status, c.discount_percent, c.semester_cost,
           c.valid_from, c.valid_to, c.is_current, c.valid_from AS load_date, c.version_num
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ods_contract_code ORDER BY valid_from, valid_to NULLS LAST
        ) AS version_num
        FROM {contracts}
    ) AS c
    LEFT JOIN {applicants} AS a ON c.applicant_code <=> a.applicant_code
    LEFT JOIN {programs} AS g ON c.program_name <=> g.program_name""",
)

# Current schedules with the applicant's payment totals, repeated on each schedule. Casting the join
# key to binary forces a new shuffle, which lets Spark split skewed partitions.
schedule_summary = _view(
    "v_mag_schedule_summary",
    "schedules payments applicants",
    f"""SELECT s.fact_schedule_id, s.schedule_code, s.owner, s.applicant_code, account.full_name,
           s.payment_status, s.discount_value,
           coalesce(payments, 0) AS payment_count,
           {money_or_zero("paid")} AS total_paid,
           coalesce(last_paid_on, {_SENTINEL_DATE}) AS last_payment_date,
           s.valid_from, s.valid_to, s.is_current
    FROM {{schedules}} AS s
    LEFT JOIN (
        SELECT binary(a.applicant_code) AS code, a.full_name, t.payments, t.paid, t.last_paid_on
        FROM {{applicants}} AS a
        LEFT JOIN {_PAYMENT_TOTALS_SQL} AS t ON a.applicant_code <=> t.applicant_code
    ) AS account ON binary(s.applicant_code) <=> account.code
    WHERE s.is_current""",
)


def _build_applicant_summary_view(payment_multiplier: str) -> View:
    query = f"""SELECT a.applicant_id, a.applicant_code, a.full_name, a.email,
           coalesce(active, 0) AS active_contracts,
           coalesce(closed, 0) AS closed_contracts,
           coalesce(payments, 0) AS payments_count,
           programs,
           {money_or_zero(f"paid * {payment_multiplier}")} AS total_paid
    FROM {{applicants}} AS a
    LEFT JOIN (
        SELECT applicant_code, count_if(is_current) AS active, count_if(NOT is_current) AS closed,
               array_join(sort_array(collect_set(program_name)), ', ') AS programs
        FROM {{contracts}} GROUP BY applicant_code
    ) AS c ON a.applicant_code <=> c.applicant_code
    LEFT JOIN {_PAYMENT_TOTALS_SQL} AS t ON a.applicant_code <=> t.applicant_code"""
    return _view("v_mag_applicant_summary", "applicants contracts payments", query)


_REPORTED_SUMMARY_VIEW = _build_applicant_summary_view("coalesce(active + closed, 1)")


def applicant_summary(
    applicants: DataFrame,
    contracts: DataFrame,
    payments: DataFrame,
    count_once: bool = False,
) -> DataFrame:
    """Summarize each applicant's current and closed contract versions, programs and payments.

    To match the offices' historical reporting, `total_paid` counts an applicant's payments once per
    contract version. Set `count_once` to count each payment only once.
    """
    view = _build_applicant_summary_view("1") if count_once else _REPORTED_SUMMARY_VIEW
    return view(applicants, contracts, payments)


VIEWS = (
    contract_view,
    payment_view,
    admission_stats,
    contract_history,
    schedule_summary,
    _REPORTED_SUMMARY_VIEW,
)
