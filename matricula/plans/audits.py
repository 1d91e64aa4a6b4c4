"""Post-load data quality checks: natural keys, foreign keys, layer counts and parse failures."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import sql_literal, quote_identifier
from matricula.operators import quality
from matricula.operators.dedup import union_tables
from matricula.operators.history import get_current_versions
from matricula.plans.bachelor import typed as bachelor
from matricula.plans.load import Feed
from matricula.plans.master import typed as master
from matricula.plans.master.typed import TypedFrames
from matricula.plans.quarantine import quarantine_of
from matricula.plans.staging import read_staged, staging_table_name
from matricula.plans.typed import TypedTable
from matricula.sources.exports import Export
from matricula.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ForeignKey:
    """A column of one typed table whose values must occur in a column of another."""

    rule: str
    child: TypedTable
    column: str
    parent: TypedTable
    parent_column: str


# Contracts are the only source of master applicants.
_APPLICANT_REFERENCE = (master.CONTRACTS, "applicant_code")
_CONTRACT_REFERENCE = (master.CONTRACTS, "code")
_APPLICATION_REFERENCE = (bachelor.APPLICATIONS, "app_id")

FOREIGN_KEYS = (
    ForeignKey(
        "schedule_applicant", master.SCHEDULES, "applicant_code", *_APPLICANT_REFERENCE
    ),
    ForeignKey(
        "payment_applicant", master.PAYMENTS, "applicant_code", *_APPLICANT_REFERENCE
    ),
    ForeignKey(
        "payment_contract", master.PAYMENTS, "contract_code", *_CONTRACT_REFERENCE
    ),
    ForeignKey(
        "contract_application",
        bachelor.CONTRACTS,
        "id_application",
        *_APPLICATION_REFERENCE,
    ),
)

# A bachelor program's field of study and campus are nullable.
_OPTIONAL_KEY_COLUMNS = ("specialization", "city")


def audit_keys(warehouse: Warehouse, exports: Mapping[Export, DataFrame]) -> DataFrame:
    """Store and return the null and duplicate natural keys of raw exports.

    A key with one variant is a harmless exact duplicate; multiple variants indicate a conflict.
    """
    violations = (
        _format_violations(
            export.name, quality.find_key_violations(df, export.key, export.columns)
        )
        for export, df in exports.items()
    )
    return warehouse.table("audit/key_violations").replace(union_tables(violations))


def _format_violations(table: str, violations: DataFrame) -> DataFrame:
    return violations.selectExpr(
        f"{sql_literal(table)} AS table_name",
        "rule",
        "get(key_cells, 0) AS row_key",
        "get(key_cells, 1) AS row_key2",
        "row_count",
        "variants",
    )


def audit_foreign_keys(
    warehouse: Warehouse,
    tables: Mapping[TypedTable, DataFrame],
    *,
    strict: bool = False,
) -> DataFrame:
    """Store and return the typed rows that violate `FOREIGN_KEYS`. If `strict`, raise on any."""

    def find_orphans(fk: ForeignKey) -> DataFrame:
        child_df = tables[fk.child]
        parent_df = tables[fk.parent]
        return quality.orphans(
            child_df, fk.column, parent_df, fk.parent_column
        ).selectExpr(
            f"{sql_literal(fk.rule)} AS rule",
            f"string({fk.child.key[0]}) AS row_key",
            f"{fk.column} AS missing_value",
        )

    violations = warehouse.table("audit/orphans").replace(
        union_tables(map(find_orphans, FOREIGN_KEYS))
    )
    if strict:
        quality.fail_if_any(violations, "orphans")
    return violations


def build_master_checklist(
    raw: TypedFrames,
    contracts: DataFrame,
    applicants: DataFrame,
    programs: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Return counts from each master layer for manual reconciliation after a load."""
    checks = [
        (raw.contracts, {"stg_contracts": "count(DISTINCT contract_code)"}),
        (raw.schedules, {"stg_schedules": "count(DISTINCT schedule_code)"}),
        (raw.payments, {"stg_payments": "count(DISTINCT payment_id)"}),
        (
            contracts,
            {
                "ods_contracts": "count(*)",
                "ods_with_applicant": "count(applicant_code)",
                "ods_with_date": "count(contract_date)",
                "ods_distinct_applicants": "count(DISTINCT applicant_code)",
            },
        ),
        (applicants, {"dim_applicants": "count(*)"}),
        (programs, {"dim_programs": "count(*)"}),
        (
            history,
            {
                "open_versions": "count_if(is_current)",
                "closed_versions": "count_if(NOT is_current)",
            },
        ),
    ]
    return union_tables(
        quality.compute_named_counts(df, count_exprs) for df, count_exprs in checks
    )


def audit_parse_failures(raw: Mapping[TypedTable, DataFrame]) -> DataFrame:
    """Report the values that parse to null in each numeric, boolean or date export column."""

    def profile_table(table: TypedTable, df: DataFrame) -> DataFrame:
        dtypes = dict(table.clean(df).dtypes)
        rules = {
            table.source(c): rule
            for c, rule in table.rules.items()
            if dtypes[c] != "string"
        }
        failures = quality.profile_parse_failures(df, rules)
        return failures.select(F.lit(table.export.name).alias("table_name"), "*")

    return union_tables(profile_table(table, df) for table, df in raw.items())


def check_integrity(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Check the constraints on a feed's stored tables and return (table_name, check_name, value).

    Each value counts the violations of one constraint, so all of them should be 0.
    """
    specs = (*feed.typed_tables, *feed.dimensions, *feed.facts)
    stored = {spec.table: warehouse.read(spec.table) for spec in specs}
    keys = {spec.table: spec.key for spec in (*feed.typed_tables, *feed.dimensions)}
    for export in (typed_table.export for typed_table in feed.typed_tables):
        stored[staging_table_name(export)] = read_staged(warehouse, export)
        keys[staging_table_name(export)] = export.key

    def find_duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
        return df.groupBy(*key).count().filter("count > 1")

    violations = {}
    for table, key in keys.items():
        required_columns = (
            quote_identifier(column)
            for column in key
            if column not in _OPTIONAL_KEY_COLUMNS
        )
        violations[table, "repeated_keys"] = find_duplicate_keys(stored[table], *key)
        has_null_key = " OR ".join(f"{column} IS NULL" for column in required_columns)
        violations[table, "null_keys"] = stored[table].filter(has_null_key)
    for fact in feed.facts:
        df = stored[fact.table]
        violations[fact.table, "doubly_open_keys"] = find_duplicate_keys(
            get_current_versions(df), fact.key
        )
        violations[fact.table, "null_keys"] = df.filter(F.isnull(fact.key))
    for spec in (*feed.dimensions, *feed.facts):
        df = stored[spec.table]
        violations[spec.table, "repeated_ids"] = find_duplicate_keys(df, spec.id_column)
        for column, parent in feed.foreign_keys.items():
            if spec is not parent and column in df.columns:
                orphans = quality.orphans(df, column, stored[parent.table], column)
                violations[spec.table, f"unknown_{column}"] = orphans
    return quality.row_counts(warehouse.spark, violations).toDF(
        "table_name", "check_name", "value"
    )


def summarize_quarantine(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Count a feed's quarantined rows by table and reason."""
    quarantined = [
        df.select(F.lit(table).alias("table_name"), "reason")
        for table in feed.tables
        if (df := quarantine_of(warehouse, table).read_if_exists()) is not None
    ]
    empty_df = warehouse.spark.sql("SELECT '' AS table_name, '' AS reason WHERE false")
    return (
        union_tables([empty_df, *quarantined])
        .groupBy("table_name", "reason")
        .agg(F.count("*").alias("row_count"))
    )
