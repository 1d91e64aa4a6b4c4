"""Test how dry runs read tables and that their predicted impact matches a real run."""

import re

from matricula.plans import quarantine
from matricula.plans.load import load_warehouse
from matricula.plans.master import facts
from matricula.plans.master.load import MASTER_FEED
from matricula.plans.staging import StagingMode
from matricula.plans.star import Fact
from matricula.sources.exports import MAG_CONTRACTS
from matricula.sources.warehouse import Table
from tests.support import DAY1, DAY2, DAY3, to_multiset, make_export_df, get_final_plan
from tests.test_buckets import numbered


def test_large_batch_dry_run_reads_without_key_filter(spark, warehouse, monkeypatch):
    def read_asserting_no_keys(
        table, keys=None, writes=(), original_read=Table.read_if_exists
    ):
        assert keys is None
        return original_read(table, keys, writes)

    fact = Fact("fact", "id", "k", attributes=("v",), tracked=("v",))
    fact.load(warehouse, numbered(spark, 0, 3000), DAY1)
    sandbox = warehouse.sandbox()
    monkeypatch.setattr(Table, "read_if_exists", read_asserting_no_keys)
    fact.load(
        sandbox, numbered(spark, 1000, 20_000, value="if(id < 2000, 0, NULL)"), DAY2
    )
    counts_df = sandbox.read("fact").groupBy("valid_from", "valid_to").count()
    assert to_multiset(counts_df) == to_multiset(
        [(DAY1, None, 2000), (DAY1, DAY2, 1000), (DAY2, None, 18_000)]
    )


def test_dry_run_impact_scans_fact_table_once_and_skips_quarantine(
    spark, warehouse, set_options, monkeypatch
):
    def load_contracts(day, *contracts, **options):
        columns = ("contract_code", "applicant_code", "payment_status")
        records = (dict(zip(columns, row), specialization="Право") for row in contracts)
        exports = {MAG_CONTRACTS: make_export_df(spark, MAG_CONTRACTS, *records)}
        options |= {
            "exports": exports,
            "staging": StagingMode.REPLACE,
            "stop_after": "payment_facts",
        }
        return load_warehouse(warehouse, MASTER_FEED, day, **options)

    load_contracts(
        DAY1, ("K1", "A1", "waiting"), ("K2", "A1", None), run=True
    ).raise_on_failure()
    load_contracts(DAY2, ("K1", "A1", "paid"), run=True).raise_on_failure()
    valid_rows = [
        ("K1", "A1", None),
        ("K2", "A1", None),
        ("K3", "A2", "paid"),
        ("K3", "A2", "paid"),
    ]
    batch = [
        *valid_rows,
        (None, "A1", "paid"),
        ("", "A1", "paid"),
        ("K4", None, "paid"),
    ]
    with monkeypatch.context() as patch:
        patch.delattr(quarantine, "quarantine_of")
        impact_df = load_contracts(DAY3, *batch).impact

    set_options({"spark.sql.maxMetadataStringLength": "1000"})
    fact_scan_pattern = (
        rf"FileScan .*{re.escape(warehouse.root)}/{facts.CONTRACTS.table}/"
    )
    assert len(re.findall(fact_scan_pattern, get_final_plan(impact_df))) == 1
    assert {("fact_contracts", 3, 1, 1, 5), ("fact_payments", 0, 0, 0, 0)} <= set(
        to_multiset(impact_df)
    )
    load_contracts(DAY3, *batch, run=True).raise_on_failure()
    assert warehouse.read(facts.CONTRACTS.table).count() == 5
    assert (
        quarantine.quarantine_of(warehouse, facts.CONTRACTS.table).read().count() == 1
    )
