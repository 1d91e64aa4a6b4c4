"""DuckDB SQL for the bachelor queries, over views named after the exports. Omits surrogate keys."""

from matricula.queries.common_sql import (
    after,
    normalize_application_number,
    parse_bachelor_decimal,
    parse_bachelor_flag,
    parse_iso_or_day_first_date,
    qualify_first_row,
    similarity_prefilter,
    parse_person_number,
    clean_bachelor_text,
    similarity_scores_sql,
    filter_loads_through,
    scd2_versions_sql,
    parse_exact_int,
)

TRACKED_RANKS = [f"rank{n}" for n in range(2, 7)]
_ALL_RANKS = [f"rank{n}" for n in range(1, 14)]
_HAS_REQUIRED_KEYS = "code_applicant IS NOT NULL AND program IS NOT NULL"


def status_fuzzy_match_sql(source: str) -> str:
    pairs = """SELECT unnest(['Оплачен по квитанциям', 'Ожидает оплаты', 'Оплачен',
                              'Оплачен частично']) AS candidate, value FROM statuses"""
    return f"""
    WITH statuses AS (
        SELECT {clean_bachelor_text("payment_status")} AS value, count(*) AS row_count
        FROM {source} WHERE value IS NOT NULL GROUP BY value
    )
    SELECT value, row_count, candidate AS closest, similarity,
           if(similarity >= 0.75, candidate, value) AS snapped
    FROM statuses JOIN ({similarity_scores_sql(pairs)}) USING (value)
    {qualify_first_row("value", "similarity DESC, candidate DESC")}"""


def typed_applications_sql(
    source: str = "bak_applications", per: str = "app_id"
) -> str:
    return f"""
    FROM (
        SELECT {normalize_application_number("id")} AS app_id, {clean_bachelor_text("full_name")} AS full_name,
               {clean_bachelor_text("code_applicant", 50)} AS code_applicant, {clean_bachelor_text("city", 100)} AS city,
               {clean_bachelor_text("specialization")} AS specialization, {clean_bachelor_text("program")} AS program,
               {parse_exact_int("priority")} AS priority, {clean_bachelor_text("reg_number", 50)} AS reg_number,
               {clean_bachelor_text("uniq_code")} AS uniq_code, {clean_bachelor_text("sspvo_status")} AS sspvo_status,
               load_date, row_id
        FROM {source}
    ) WHERE app_id IS NOT NULL {qualify_first_row(per)}"""


def typed_scores_sql(source: str = "bak_scores", per: str = "nomer") -> str:
    ranks = ", ".join(
        f"{parse_bachelor_decimal(r, 'DECIMAL(10, 4)')} AS {r}" for r in _ALL_RANKS
    )
    return f"""
    FROM (
        SELECT {clean_bachelor_text("nomer", 50)} AS nomer, {clean_bachelor_text("full_name")} AS full_name,
               {clean_bachelor_text("code_applicant", 50)} AS code_applicant, {clean_bachelor_text("city", 100)} AS city,
               {clean_bachelor_text("specialization")} AS specialization, {clean_bachelor_text("program")} AS program,
               {parse_exact_int("priority")} AS priority, {parse_exact_int("score_without_vi")} AS score_without_vi,
               {parse_bachelor_flag("all_vi_passed")} AS all_vi_passed, {ranks}, load_date, row_id
        FROM {source}
    ) WHERE nomer IS NOT NULL {qualify_first_row(per)}"""


def typed_contracts_sql(source: str = "bak_contracts", per: str = "dogovor") -> str:
    day_offset = f"(('0x' || md5({clean_bachelor_text('dogovor', 50)})[:8])::BIGINT % 45)::INTEGER"
    return f"""
    FROM (
        SELECT {clean_bachelor_text("dogovor", 50)} AS dogovor, {parse_iso_or_day_first_date("contract_date")} AS given_date,
               coalesce(given_date, DATE '2025-06-20' + {day_offset}) AS contract_date,
               {clean_bachelor_text("full_name")} AS full_name,
               {clean_bachelor_text("code_applicant", 50)} AS code_applicant,
               {clean_bachelor_text("uniq_code")} AS uniq_code, {clean_bachelor_text("city", 100)} AS city,
               {clean_bachelor_text("specialization")} AS specialization, {clean_bachelor_text("program")} AS program,
               {normalize_application_number("id_application")} AS id_application,
               {parse_exact_int("priority")} AS priority, {clean_bachelor_text("admission_plan", 100)} AS admission_plan,
               snapped AS payment_status, {clean_bachelor_text("name_parent")} AS name_parent,
               {clean_bachelor_text("number_parent", 50)} AS number_parent, {clean_bachelor_text("bvi", 50)} AS bvi,
               {parse_exact_int("ege")} AS ege, {parse_exact_int("individual_achievements")} AS individual_achievements,
               {parse_bachelor_decimal("total", "DECIMAL(14, 2)")} AS total, load_date, row_id
        FROM {source} LEFT JOIN ({status_fuzzy_match_sql(source)}) ON value = {clean_bachelor_text("payment_status")}
    ) WHERE dogovor IS NOT NULL {qualify_first_row(per)}"""


def build_layer_ctes(applications: str, scores: str, contracts: str) -> str:
    """Build a WITH clause deriving the spelling map, dimensions and facts from three typed tables."""
    pairs = f"""SELECT DISTINCT other.value AS candidate, own.value
                FROM uses AS own JOIN uses AS other USING (field)
                WHERE own.value <> other.value AND {similarity_prefilter("other.value", "own.value", 0.88)}"""

    def normalize_spellings(table: str) -> str:
        return f"""SELECT t.* REPLACE (p.canonical AS program, s.canonical AS specialization)
            FROM {table} AS t
            LEFT JOIN spellings AS p ON p.field = 'program' AND p.value = t.program
            LEFT JOIN spellings AS s ON s.field = 'specialization' AND s.value = t.specialization"""

    return f"""
    WITH applications AS ({applications}), scores AS ({scores}), contracts AS ({contracts}),
    pooled AS (
        SELECT 1 AS source, * FROM applications
        UNION ALL BY NAME SELECT 2 AS source, * FROM scores
        UNION ALL BY NAME SELECT 3 AS source, * FROM contracts
    ),
    uses AS (
        SELECT field, value, count(*) AS uses
        FROM (SELECT unnest(['program', 'specialization']) AS field,
                     unnest([program, specialization]) AS value FROM pooled)
        WHERE value IS NOT NULL GROUP BY ALL
    ),
    nearest AS (
        SELECT other.field, scored.value, candidate AS closest, other.uses AS closest_uses
        FROM ({similarity_scores_sql(pairs)}) AS scored JOIN uses AS other ON other.value = candidate
        WHERE similarity >= 0.88
        {qualify_first_row("other.field, scored.value", "similarity DESC, candidate DESC")}
    ),
    spellings AS (
        SELECT field, value, uses, closest, if(closest_uses > uses, closest, value) AS canonical
        FROM uses LEFT JOIN nearest USING (field, value)
    ),
    applicants AS (
        SELECT code_applicant, full_name, city, uniq_code FROM pooled
        WHERE code_applicant IS NOT NULL
        {qualify_first_row("code_applicant", "source DESC, load_date DESC, row_id DESC")}
    ),
    programs AS (
        SELECT DISTINCT program, specialization, city FROM ({normalize_spellings("pooled")})
        WHERE program IS NOT NULL
    ),
    fact_applications AS (FROM ({normalize_spellings("applications")}) WHERE {_HAS_REQUIRED_KEYS}),
    fact_scores AS (FROM ({normalize_spellings("scores")}) WHERE {_HAS_REQUIRED_KEYS}),
    fact_contracts AS (FROM ({normalize_spellings("contracts")}) WHERE {_HAS_REQUIRED_KEYS})"""


def build_mid_season_ctes(load_filter) -> str:
    """Build the layer CTEs with `load_filter` applied to each export at the mid-season date."""
    return build_layer_ctes(
        typed_applications_sql(load_filter("bak_applications", "2025-07-15")),
        typed_scores_sql(load_filter("bak_scores", "2025-07-15")),
        typed_contracts_sql(load_filter("bak_contracts", "2025-07-15")),
    )


PAYMENT_STATUS_SNAP = status_fuzzy_match_sql("bak_contracts")
TYPED_APPLICATIONS = typed_applications_sql()
TYPED_SCORES = typed_scores_sql()
TYPED_CONTRACTS = typed_contracts_sql()


def typed_criteria_sql(source: str = "bak_criteria") -> str:
    return f"""
    FROM (
        SELECT {clean_bachelor_text("scep", 50)} AS scep, {clean_bachelor_text("direction")} AS direction,
               {clean_bachelor_text("program_name")} AS program_name,
               {clean_bachelor_text("criteria_value")} AS criteria_value, load_date, row_id
        FROM {source}
    ) WHERE scep IS NOT NULL {qualify_first_row("scep")}"""


TYPED_CRITERIA = typed_criteria_sql()

LAYER_CTES = build_layer_ctes(TYPED_APPLICATIONS, TYPED_SCORES, TYPED_CONTRACTS)

PROGRAM_SPELLING_MAP = f"{LAYER_CTES} FROM spellings"

PROGRAM_SPELLING_CHAINS = f"""
WITH RECURSIVE map AS MATERIALIZED ({PROGRAM_SPELLING_MAP}),
walk AS (
    SELECT field, value, uses, value AS root, 0 AS hops FROM map
    UNION ALL
    SELECT walk.field, walk.value, walk.uses, map.canonical, hops + 1
    FROM walk JOIN map ON map.field = walk.field AND map.value = walk.root
    WHERE map.canonical <> map.value
)
SELECT field, value, root, hops, (sum(uses) OVER (PARTITION BY field, root))::BIGINT AS root_uses
FROM (FROM walk {qualify_first_row("field, value", "hops DESC")})"""

DIM_APPLICANTS = f"{LAYER_CTES} FROM applicants"
DIM_PROGRAMS = f"{LAYER_CTES} FROM programs"

DIM_CRITERIA = f"""{LAYER_CTES}
SELECT scep, direction, program_name, criteria_value, count(*) AS candidates,
       count(*) > 1 AS ambiguous
FROM ({TYPED_CRITERIA}) JOIN programs ON program = program_name GROUP BY ALL"""

APPLICANT_DIMENSION_MERGE = f"""
SELECT code_applicant, full_name, city, uniq_code,
       min(day) OVER (PARTITION BY code_applicant) AS created_on, day AS updated_on
FROM (
    ({build_mid_season_ctes(filter_loads_through)} SELECT *, DATE '2025-07-15' AS day FROM applicants)
    UNION ALL ({build_mid_season_ctes(after)} SELECT *, DATE '2025-08-05' FROM applicants)
) {qualify_first_row("code_applicant", "day DESC")}"""

FACT_KEYS = f"""{LAYER_CTES}
SELECT entity, row_key, code_applicant, program, specialization, city, priority,
       load_date AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM (
    SELECT 'applications' AS entity, app_id AS row_key, * FROM fact_applications
    UNION ALL BY NAME SELECT 'scores' AS entity, nomer AS row_key, * FROM fact_scores
    UNION ALL BY NAME SELECT 'contracts' AS entity, dogovor AS row_key, * FROM fact_contracts
)"""


def _history_sql(
    build_typed_sql, source: str, key: str, tracked_columns: list[str]
) -> str:
    return scd2_versions_sql(
        f"FROM ({build_typed_sql(source, f'{key}, load_date')}) WHERE {_HAS_REQUIRED_KEYS}",
        key,
        tracked_columns,
    )


APPLICATION_VERSIONS = f"""
SELECT app_id, code_applicant, program, priority, reg_number, uniq_code, sspvo_status,
       valid_from, valid_to, is_current
FROM ({_history_sql(typed_applications_sql, "bak_applications", "app_id", ["sspvo_status", "priority"])})"""

SCORE_VERSIONS = f"""
SELECT * EXCLUDE (full_name, city, specialization, load_date, row_id)
FROM ({_history_sql(typed_scores_sql, "bak_scores", "nomer", TRACKED_RANKS)})"""

CONTRACT_HISTORY = f"""{LAYER_CTES}
SELECT dogovor, contract_date, code_applicant, applicants.full_name,
       coalesce(canonical, program) AS program, payment_status, total,
       valid_from, valid_to, is_current
FROM ({_history_sql(typed_contracts_sql, "bak_contracts", "dogovor", ["payment_status", "total"])})
LEFT JOIN applicants USING (code_applicant)
LEFT JOIN spellings ON field = 'program' AND value = program
ORDER BY dogovor, valid_from"""

_MID_SEASON_SCORES = _history_sql(
    typed_scores_sql,
    filter_loads_through("bak_scores", "2025-07-15"),
    "nomer",
    TRACKED_RANKS,
)
_CHANGED_RANKS = ", ".join(
    f"if(s.{r} IS DISTINCT FROM b.{r}, '{r}', NULL)" for r in TRACKED_RANKS
)

VERSION_CHANGE_PLAN = f"""
SELECT coalesce(s.nomer, b.nomer) AS nomer,
       CASE WHEN s.nomer IS NULL THEN 'insert' WHEN b.nomer IS NULL THEN 'absent'
            WHEN coalesce({_CHANGED_RANKS}) IS NULL THEN 'unchanged' ELSE 'replace' END AS action,
       if(action = 'replace', concat_ws(',', {_CHANGED_RANKS}), NULL) AS changed_columns
FROM (FROM ({_MID_SEASON_SCORES}) WHERE is_current) AS s
FULL JOIN (FROM ({typed_scores_sql(after("bak_scores", "2025-07-15"))}) WHERE {_HAS_REQUIRED_KEYS}) AS b
ON s.nomer = b.nomer"""

APPLICATION_VIEW = f"""{LAYER_CTES}
SELECT app_id, code_applicant, a.full_name, a.city, program, specialization, priority,
       sspvo_status, reg_number, load_date
FROM fact_applications JOIN applicants AS a USING (code_applicant)"""

CONTRACT_VIEW = f"""{LAYER_CTES}
SELECT dogovor, contract_date, code_applicant, a.full_name, a.city, program, specialization,
       priority, payment_status, admission_plan, ege, bvi, individual_achievements, total,
       name_parent, number_parent, load_date
FROM fact_contracts JOIN applicants AS a USING (code_applicant)"""

SCORE_VIEW = f"""{LAYER_CTES}
SELECT nomer, code_applicant, a.full_name, a.city, program, specialization, priority,
       score_without_vi, all_vi_passed, rank1, rank2, rank3, rank4, rank5, rank6, rank13, load_date
FROM fact_scores JOIN applicants AS a USING (code_applicant)"""

PAYMENT_SUMMARY = f"""{LAYER_CTES}
SELECT program, specialization, city, payment_status, count(*) AS contracts,
       sum(total) AS total_sum, sum(total)::DOUBLE / count(total) AS avg_sum
FROM fact_contracts GROUP BY ALL"""


def _program_join_condition(left: str, right: str) -> str:
    columns = ("program", "specialization", "city")
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns)


def _choice_join_condition(left: str, right: str) -> str:
    return f"""{left}.code_applicant = {right}.code_applicant AND {left}.priority = {right}.priority
        AND {_program_join_condition(left, right)}"""


ADMISSION_STATS = f"""{LAYER_CTES}
SELECT p.*,
       (SELECT count(DISTINCT code_applicant) FROM fact_applications AS f
        WHERE {_program_join_condition("f", "p")}) AS applicants,
       (SELECT count(*) FROM fact_contracts AS f WHERE {_program_join_condition("f", "p")}) AS contracts,
       best_rank2, worst_rank2,
       (sign(points) * ((abs(points) // n + 50) // 100) * 0.01)::DECIMAL(10, 2) AS avg_rank2
FROM programs AS p LEFT JOIN (
    SELECT program, specialization, city, min(rank2) AS best_rank2, max(rank2) AS worst_rank2,
           sum((rank2 * 10000)::BIGINT)::BIGINT AS points, count(rank2) AS n
    FROM fact_scores GROUP BY ALL
) AS s ON {_program_join_condition("s", "p")}"""

ADMISSION_FUNNEL = f"""{LAYER_CTES},
applied AS (SELECT DISTINCT program, code_applicant FROM fact_applications),
passed AS (
    FROM applied INTERSECT SELECT program, code_applicant FROM fact_scores WHERE all_vi_passed
),
contracted AS (FROM passed INTERSECT SELECT program, code_applicant FROM fact_contracts),
paid AS (
    FROM contracted INTERSECT SELECT program, code_applicant FROM fact_contracts
    WHERE payment_status IN ('Оплачен', 'Оплачен по квитанциям')
)
SELECT program, count(*) AS applied, count(passed.program) AS passed,
       count(contracted.program) AS contracted, count(paid.program) AS paid
FROM applied
LEFT JOIN passed USING (program, code_applicant)
LEFT JOIN contracted USING (program, code_applicant)
LEFT JOIN paid USING (program, code_applicant)
GROUP BY program"""

_CHOICE_COLUMNS = {
    "city": "f.city",
    "spec": "f.specialization",
    "prog": "f.program",
    "score": "s.rank2",
    "pay_status": "c.payment_status",
}
_PIVOT_EXPRESSIONS = ", ".join(
    f"max(if(f.priority = {n}, {column}, NULL)) AS {name}_p{n}"
    for n in range(1, 21)
    for name, column in _CHOICE_COLUMNS.items()
)


def _pivot_choices_sql(person_column: str) -> str:
    return f"""
    SELECT {parse_person_number(person_column)} AS person, {_PIVOT_EXPRESSIONS}
    FROM fact_applications AS f JOIN applicants AS a USING (code_applicant)
    LEFT JOIN fact_scores AS s ON {_choice_join_condition("s", "f")}
    LEFT JOIN fact_contracts AS c ON {_choice_join_condition("c", "f")}
    WHERE person IS NOT NULL AND f.priority BETWEEN 1 AND 20 GROUP BY person"""


RANKED_CHOICES = (
    f"{LAYER_CTES} FROM ({_pivot_choices_sql('f.uniq_code')}) WHERE person >= 1"
)

STUDENTS = f"""
SELECT c.dogovor, c.contract_date, a.full_name, a.code_applicant, a.uniq_code, c.city, c.program,
       c.specialization, c.priority, f.app_id AS id_application, c.admission_plan, c.payment_status,
       c.name_parent, c.number_parent, c.bvi, c.ege, c.individual_achievements, c.total,
       choices.* EXCLUDE (person)
FROM fact_contracts AS c JOIN applicants AS a USING (code_applicant)
LEFT JOIN fact_applications AS f ON {_choice_join_condition("f", "c")}
LEFT JOIN ({_pivot_choices_sql("a.uniq_code")}) AS choices
    ON choices.person = {parse_person_number("a.uniq_code")}"""

ENRICHED_STUDENTS = f"{LAYER_CTES} {STUDENTS}"

APPLICANT_IDENTITY_GROUPS = f"""
WITH RECURSIVE claims AS (
    SELECT DISTINCT code_applicant, {parse_person_number("uniq_code")} AS person
    FROM (({TYPED_APPLICATIONS}) UNION ALL BY NAME ({TYPED_CONTRACTS}))
    WHERE code_applicant IS NOT NULL
),
reach AS (
    SELECT code_applicant, code_applicant AS reached FROM claims
    UNION
    SELECT reach.code_applicant, far.code_applicant
    FROM reach JOIN claims AS near ON near.code_applicant = reached AND near.person >= 1
    JOIN claims AS far ON far.person = near.person
)
SELECT code_applicant, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY ALL"""

_NAME_PAIRS = f"""
SELECT DISTINCT a.full_name AS candidate, b.full_name AS value
FROM applicants AS a JOIN applicants AS b ON a.code_applicant < b.code_applicant
WHERE a.full_name <> '' AND {similarity_prefilter("a.full_name", "b.full_name", 0.88)}"""

SIMILAR_APPLICANT_NAMES = f"""{LAYER_CTES}
SELECT a.code_applicant AS code_a, b.code_applicant AS code_b, candidate AS name_a,
       value AS name_b, similarity
FROM ({similarity_scores_sql(_NAME_PAIRS)})
JOIN applicants AS a ON a.full_name = candidate JOIN applicants AS b ON b.full_name = value
WHERE similarity >= 0.88 AND a.code_applicant < b.code_applicant"""

OFFER_LIST = f"""{LAYER_CTES},
judged AS (
    SELECT code_applicant, app_id, priority, program, specialization, city,
           (SELECT max(rank2) FROM fact_scores AS s WHERE {_choice_join_condition("s", "a")}) AS points,
           (SELECT max({parse_bachelor_decimal("criteria_value", "DECIMAL(10, 4)")})
            FROM ({TYPED_CRITERIA}) WHERE program_name = a.program) AS criterion,
           EXISTS (FROM fact_contracts AS c WHERE {_choice_join_condition("c", "a")}) AS has_contract
    FROM fact_applications AS a
),
best AS (
    FROM judged WHERE priority >= 1 AND points >= criterion
    {qualify_first_row("code_applicant", "priority, app_id")}
)
SELECT code_applicant, full_name, app_id, priority, program, specialization, best.city,
       points, criterion,
       rank() OVER (PARTITION BY program, specialization, best.city ORDER BY points DESC) AS place,
       has_contract
FROM best JOIN applicants USING (code_applicant)"""
