"""Master reconciliation checks: balances, overcounted revenue, coverage gaps and missed updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.program_names import match_key
from matricula.operators.dedup import keep_last, union_tables
from matricula.operators.fuzzy import find_closest_matches
from matricula.operators.joins import lookup_join
from matricula.operators.outline import DETAIL
from matricula.plans.master import typed
from matricula.plans.master.measures import (
    IS_NOT_DELETED,
    select_contract_flags,
    money_or_zero,
    sum_amount,
)
from matricula.plans.staging import get_arrival_columns
from matricula.scratch import materialize

# Minimum similarity for suggesting an outline line as the match for an unlisted program.
SUGGESTION_CUTOFF = 0.88


def payment_balances(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile payments with each contract's first-semester cost and flag unknown contracts."""
    valid_payments = payments.filter(f"contract_code IS NOT NULL AND {IS_NOT_DELETED}")
    combined_df = union_tables(
        [
            contracts.selectExpr(
                "code AS contract_code", "semester_cost", "true AS known"
            ),
            valid_payments.select("contract_code", "payment_id", "payment_amount"),
        ]
    )
    contract_totals = combined_df.groupBy("contract_code").agg(
        F.max("known").alias("known"),
        F.max("semester_cost").alias("semester_cost"),
        F.count("payment_id").alias("payments"),
        sum_amount("payment_amount").alias("paid"),
    )
    return contract_totals.selectExpr(
        "contract_code",
        "semester_cost",
        "payments",
        "paid",
        "CAST(semester_cost - paid AS DECIMAL(38, 4)) AS balance",
        """CASE WHEN known IS NULL THEN 'no_contract'
                WHEN semester_cost IS NULL THEN 'no_cost'
                WHEN paid = semester_cost THEN 'settled'
                WHEN paid > semester_cost THEN 'overpaid'
                WHEN paid <= 0 THEN 'unpaid'
                ELSE 'underpaid' END AS state""",
    )


def compute_revenue_overcount(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each program's reported revenue with revenue counting each non-deleted payment once.

    A payment is attributed to the contract it references if that is one of the applicant's signed
    contracts, and otherwise to the applicant's signed contract with the lowest code.
    """
    contract_flags = select_contract_flags(
        contracts, "applicant_code", "code AS contract_code"
    )
    signed_contracts = contract_flags.filter(
        "signed = 1 AND applicant_code IS NOT NULL"
    )
    non_deleted_amount = f"if({IS_NOT_DELETED}, payment_amount, NULL) AS live"
    payment_amounts = payments.selectExpr(
        "applicant_code", "contract_code", "payment_amount", non_deleted_amount
    )

    contract_totals = (
        union_tables([signed_contracts, payment_amounts])
        .groupBy("applicant_code", "contract_code")
        .agg(
            F.expr("count(signed) > 0 AS signed"),
            F.max("match_key").alias("match_key"),
            sum_amount("payment_amount").alias("received"),
            sum_amount("live").alias("live"),
        )
    )
    contract_totals = materialize(contract_totals, "entries")
    applicant_totals = contract_totals.groupBy("applicant_code").agg(
        sum_amount("received").alias("all_received"),
        sum_amount("if(signed, NULL, live)").alias("unplaced"),
        F.expr("min(if(signed, contract_code, NULL)) AS first_contract"),
    )
    signed_totals = lookup_join(
        contract_totals.filter("signed"), applicant_totals, ["applicant_code"]
    )
    attributed_amount = "live + if(contract_code = first_contract, unplaced, 0)"
    return (
        union_tables([signed_totals, contract_flags.select("match_key")])
        .groupBy("match_key")
        .agg(
            sum_amount("all_received").alias("reported"),
            sum_amount(attributed_amount).alias("counted_once"),
        )
        .selectExpr("*", f"{money_or_zero('reported - counted_once')} AS overcount")
    )


def find_coverage_gaps(contracts: DataFrame, outline: DataFrame) -> DataFrame:
    """Find programs that have contracts but are missing from or duplicated in the outline.

    For a missing program, suggest the closest fuzzy match that meets `SUGGESTION_CUTOFF`.
    """
    outline_keys = outline.filter(f"level = {DETAIL}").selectExpr(
        f"{match_key('label')} AS match_key"
    )
    program_counts = (
        union_tables(
            [
                select_contract_flags(contracts.filter("specialization IS NOT NULL")),
                outline_keys,
            ]
        )
        .groupBy("match_key")
        .agg(
            F.expr("count_if(signed IS NULL) AS outline_lines"),
            F.count("signed").alias("contracts"),
            F.sum("signed").alias("signed"),
        )
    )
    program_counts = materialize(program_counts, "coverage")
    suggestions = find_closest_matches(
        program_counts.filter("outline_lines = 0").select("match_key"),
        program_counts.filter("outline_lines > 0").select("match_key"),
        SUGGESTION_CUTOFF,
    ).selectExpr("text AS match_key", "closest AS suggestion")
    gaps = program_counts.filter("contracts > 0 AND outline_lines != 1")
    return lookup_join(gaps, suggestions, ["match_key"]).selectExpr(
        "match_key",
        "if(outline_lines = 0, 'missing', 'repeated') AS problem",
        "outline_lines",
        "contracts",
        "signed",
        "suggestion",
    )


def find_missed_updates(raw_contracts: DataFrame) -> DataFrame:
    """Find contracts whose latest export differs from the row retained by append-only staging."""
    tracked_cols = {
        "status": "payment_status",
        "active": "is_active",
        "discount": "discount_percent",
        "cost": "semester_cost",
    }

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        exprs = [
            f"{column} AS {prefix}_{suffix}" for suffix, column in tracked_cols.items()
        ]
        return df.selectExpr("code", f"load_date AS {prefix}_on", *exprs)

    exported_df = typed.CONTRACTS.per_load(raw_contracts)
    latest_df = select_with_prefix(
        keep_last(exported_df, ["code"], get_arrival_columns(exported_df)), "latest"
    )
    joined_df = select_with_prefix(typed.CONTRACTS.current(raw_contracts), "kept").join(
        latest_df, "code"
    )
    changed_df = joined_df.filter(
        " OR ".join(f"NOT kept_{suffix} <=> latest_{suffix}" for suffix in tracked_cols)
    )
    output_cols = [
        f"{prefix}_{suffix}"
        for suffix in ("on", *tracked_cols)
        for prefix in ("kept", "latest")
    ]
    return changed_df.select("code", *output_cols)
