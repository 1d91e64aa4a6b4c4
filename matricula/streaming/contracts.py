"""Streaming jobs for master contracts: version history and live counts per program."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators.dedup import union_tables
from matricula.plans.master import facts, typed
from matricula.plans.master.measures import CONTRACT_FLAGS, select_contract_flags
from matricula.plans.staging import conform_to_staging_schema
from matricula.sources.warehouse import Warehouse
from matricula.streaming.runner import run_deduplicated_stream

HISTORY_TABLE = "live/contract_history"
COUNTS_TABLE = "live/program_counts"
_LOADS_TABLE = "live/contract_loads"
_LATEST_TABLE = "live/contract_flags"

_ARRIVAL_ORDER = ("load_date", "row_id")


def maintain_history(warehouse: Warehouse, raw_contracts: DataFrame) -> None:
    """Update `HISTORY_TABLE` with the version history of all rows received, ordered by load date.

    A late-arriving row can add, change or remove versions, so each contract's per-load snapshots
    are retained and used to recompute the history of the contracts in each batch.
    """
    fact = facts.CONTRACTS
    source_columns = [
        typed.CONTRACTS.source(c) for c in ("code", "specialization", *fact.attributes)
    ]
    code = F.expr(typed.CONTRACTS.expression("code"))
    key = [fact.key]
    rows = raw_contracts.select(
        code.alias(fact.key), *_ARRIVAL_ORDER, *source_columns
    ).dropna(subset=key)
    dedup_key = [*key, "contract_code", "load_date"]
    loads = warehouse.table(_LOADS_TABLE)
    history = warehouse.table(HISTORY_TABLE)

    def process_batch(batch: DataFrame) -> None:
        loads.upsert(batch, dedup_key, bucket_by=key)
        affected_keys = batch.select(*key).distinct()
        snapshots = conform_to_staging_schema(
            loads.read(affected_keys), typed.CONTRACTS.export
        )
        versions = fact.history(
            facts.contract_offers(typed.CONTRACTS.per_load(snapshots))
        )
        history.upsert(
            versions.drop(fact.id_column), key, clearing=affected_keys, bucket_by=key
        )

    run_deduplicated_stream(
        warehouse, "contract_history", rows, process_batch, dedup_key, _ARRIVAL_ORDER
    )


def maintain_program_counts(warehouse: Warehouse, raw_contracts: DataFrame) -> None:
    """Update `COUNTS_TABLE` with contract counts per program, using each contract's latest row.

    Each batch retracts its contracts' previous contributions and adds the new ones. The counts are
    written before the contract rows and record the contract table version they were based on. This
    makes replays idempotent: one between the two writes is detected, and one after both nets to zero.
    """
    measures = ("contracts", *CONTRACT_FLAGS)

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        flags = (f"{sign} * {flag} AS {flag}" for flag in CONTRACT_FLAGS)
        return df.selectExpr("match_key", f"{sign} AS contracts", *flags)

    def process_batch(batch: DataFrame) -> None:
        latest = warehouse.table(_LATEST_TABLE)
        counts = warehouse.table(COUNTS_TABLE)
        base_version = {latest.name: latest.state().last_write}
        if counts.state().progress != base_version:
            parts = [to_deltas(batch, 1)]
            if latest.exists():
                parts += [
                    to_deltas(latest.read(batch.select("code")), -1),
                    counts.read(),
                ]
            totals = (
                union_tables(parts)
                .groupBy("match_key")
                .agg(*(F.sum(m).alias(m) for m in measures))
            )
            counts.replace(totals.filter("contracts > 0"), progress=base_version)
        latest.upsert(batch, ["code"], bucket_by=["code"])

    contracts = typed.CONTRACTS.clean(raw_contracts).filter("code IS NOT NULL")
    rows = select_contract_flags(contracts, "code", *_ARRIVAL_ORDER)
    run_deduplicated_stream(
        warehouse,
        "program_counts",
        rows,
        process_batch,
        ["code"],
        _ARRIVAL_ORDER,
        last=True,
    )
