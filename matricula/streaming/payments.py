"""Streaming jobs for payments: maintain the typed table and match payments to applicants."""

from functools import partial

from pyspark.sql import DataFrame

from matricula.operators.dedup import union_tables
from matricula.operators.joins import lookup_join
from matricula.operators.merge import replace_by_key
from matricula.plans.master import typed
from matricula.session import run_concurrently
from matricula.sources.warehouse import Warehouse
from matricula.streaming.runner import run_deduplicated_stream

PAYMENTS_TABLE = "live/payments"
MATCHING_TABLE = "live/payment_matching"
_APPLICANTS_TABLE = "live/known_applicants"
# Payments that are or were waiting. A new contract can only move these to an earlier release date.
_DELAYED_TABLE = "live/delayed_payments"

_KEY = ["payment_id"]
_ARRIVAL_ORDER = ("load_date", "row_id")
_MATCHING_COLUMNS = ("payment_id", "applicant_code", "payment_amount", *_ARRIVAL_ORDER)


def maintain_payments(warehouse: Warehouse, raw_payments: DataFrame) -> None:
    """Upsert each payment's latest typed row into `PAYMENTS_TABLE`, so corrections are applied."""

    def process_batch(batch: DataFrame) -> None:
        valid_rows = typed.PAYMENTS.clean(batch).filter("payment_id IS NOT NULL")
        upsert = partial(
            warehouse.table(PAYMENTS_TABLE).upsert, valid_rows, _KEY, bucket_by=_KEY
        )
        quarantine = partial(typed.PAYMENTS.quarantine_keyless, warehouse, batch)
        run_concurrently(warehouse.spark, [upsert, quarantine])

    # Key rows with a null payment ID by `row_id` so they are not treated as duplicates.
    payment_id_expr = typed.PAYMENTS.expression("payment_id")
    dedup_key = [payment_id_expr, f"if({payment_id_expr} IS NULL, row_id, NULL)"]
    run_deduplicated_stream(
        warehouse,
        "payments",
        raw_payments,
        process_batch,
        dedup_key,
        _ARRIVAL_ORDER,
        last=True,
    )


def match_payments(
    warehouse: Warehouse, raw_payments: DataFrame, raw_contracts: DataFrame
) -> None:
    """Update `MATCHING_TABLE` with each payment's earliest row and its match status.

    A payment is 'waiting' until a contract references its applicant, and 'released' from then on.
    Payments without an applicant code are 'rejected'. Waiting payments never expire.
    """
    payments = (
        typed.PAYMENTS.clean(raw_payments)
        .filter("payment_id IS NOT NULL")
        .select(*_MATCHING_COLUMNS)
    )
    contract_applicants = (
        typed.CONTRACTS.clean(raw_contracts)
        .dropna(subset=["code", "applicant_code"])
        .select("applicant_code", *_ARRIVAL_ORDER)
    )
    applicants, matching, delayed = map(
        warehouse.table, (_APPLICANTS_TABLE, MATCHING_TABLE, _DELAYED_TABLE)
    )

    def process_batch(batch: DataFrame) -> None:
        batch_applicants = batch.filter("payment_id IS NULL").select(
            "applicant_code", "load_date"
        )
        batch_applicants = batch_applicants.withColumnRenamed("load_date", "known_on")
        applicants.upsert(
            batch_applicants, ["applicant_code"], bucket_by=["applicant_code"]
        )

        affected = batch.filter("payment_id IS NOT NULL")
        if delayed.exists():
            candidates = matching.read(
                delayed.read(batch_applicants.select("applicant_code")).select(*_KEY)
            )
            to_rematch = lookup_join(
                candidates, batch_applicants, ["applicant_code"], "inner"
            ).filter(
                "released_on IS NULL OR released_on > greatest(load_date, known_on)"
            )
            affected = replace_by_key(
                to_rematch.select(*_MATCHING_COLUMNS), affected, _KEY
            )
        known_applicants = applicants.read(batch.select("applicant_code"))
        match_results = matching.upsert(
            _with_match_status(affected, known_applicants), _KEY, bucket_by=_KEY
        )
        delayed_payments = match_results.filter("state = 'waiting' OR days_waited > 0")
        delayed.append(
            delayed_payments.select("applicant_code", *_KEY),
            bucket_by=["applicant_code"],
        )

    dedup_key = [*_KEY, "if(payment_id IS NULL, applicant_code, NULL)"]
    events = union_tables([payments, contract_applicants])
    run_deduplicated_stream(
        warehouse, "payment_matching", events, process_batch, dedup_key, _ARRIVAL_ORDER
    )


def _with_match_status(payments: DataFrame, applicants: DataFrame) -> DataFrame:
    released_on = "if(known_on IS NULL, NULL, greatest(load_date, known_on))"
    return lookup_join(payments, applicants, ["applicant_code"]).selectExpr(
        *_MATCHING_COLUMNS,
        """CASE WHEN applicant_code IS NULL THEN 'rejected'
                WHEN known_on IS NULL THEN 'waiting'
                ELSE 'released' END AS state""",
        f"{released_on} AS released_on",
        f"datediff({released_on}, load_date) AS days_waited",
    )
