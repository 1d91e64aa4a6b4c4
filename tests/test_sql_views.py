"""Tests for querying the published views from a SQL-only client."""

from pathlib import Path

from pyspark.sql import functions as F

from matricula.plans.feeds import FEEDS
from matricula.plans.load import load_warehouse
from matricula.plans.master.load import MASTER_FEED
from matricula.plans.staging import StagingMode
from matricula.queries import loads
from matricula.sources.exports import MAG_CONTRACTS
from tests.support import DAY1, DAY2, to_multiset, make_export_df


def test_views_created_once_reflect_later_loads_and_compaction(spark, warehouse):
    def load(day, *statuses):
        defaults = {
            "applicant_code": "A1",
            "specialization": "Право",
            "contract_code": "K1",
        }
        contracts_df = make_export_df(
            spark, MAG_CONTRACTS, *(defaults | {"payment_status": s} for s in statuses)
        )
        options = {
            "staging": StagingMode.REPLACE,
            "stop_after": "payment_facts",
            "run": True,
        }
        report = load_warehouse(
            warehouse,
            MASTER_FEED,
            day,
            exports={MAG_CONTRACTS: contracts_df},
            **options
        )
        report.raise_on_failure()

    load(DAY1)
    client = spark.newSession()
    for statement in (
        Path(MASTER_FEED.publish_script(warehouse)).read_text().split(";")[:-1]
    ):
        client.sql(statement)
    history_sql = "SELECT payment_status, valid_to FROM v_mag_contract_history"
    assert client.sql(history_sql).isEmpty()
    load(DAY1, "waiting")
    load(DAY2, "paid")
    assert to_multiset(client.sql(history_sql)) == to_multiset(
        [("waiting", DAY2), ("paid", None)]
    )

    MASTER_FEED.compact(warehouse)
    for name, view in MASTER_FEED.views(warehouse).items():
        assert (client.table(name).dtypes, to_multiset(client.table(name))) == (
            view.dtypes,
            to_multiset(view),
        )


def test_client_reports_match_library_views_after_each_run(
    spark, messy_season, monkeypatch
):
    expected = []

    def load_and_summarise(
        warehouse, folder, day, original_load=loads._load_both_feeds
    ):
        original_load(warehouse, folder, day)
        for feed in FEEDS.values():
            for name, view in feed.views(warehouse).items():
                title, group_col, amount_expr = loads._VIEWS[name]
                totals_df = view.groupBy(group_col).agg(
                    F.count("*"), F.sum(F.expr(amount_expr))
                )
                expected.extend((day, title, *row) for row in totals_df.collect())

    monkeypatch.setattr(loads, "_load_both_feeds", load_and_summarise)
    reports_df = loads.client_reports(spark, messy_season)
    assert (
        to_multiset(reports_df) == to_multiset(expected)
        and len({row[:2] for row in expected}) == 24
    )
    assert dict(reports_df.dtypes)["amount"] == "decimal(38,4)"
