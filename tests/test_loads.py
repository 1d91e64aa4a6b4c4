"""End-to-end load tests: layers, dry runs, failures, retries and restarts."""

import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from matricula.operators.quality import DataQualityError
from matricula.plans import audits
from matricula.plans.bachelor.load import BACHELOR_FEED
from matricula.plans.load import LoadOptions, load_warehouse, simulate_load
from matricula.plans.master.load import MASTER_FEED, store_outline
from matricula.plans.nightly import run_nightly_load
from matricula.plans.quarantine import quarantine_of
from matricula.plans.runs import PipelineRun, Step, get_run_log_table
from matricula.plans.staging import StagingMode
from matricula.plans.star import BackdatedRunError, OrphanError
from matricula.queries import (
    bachelor_sql,
    loads,
    loads_sql,
    master_sql,
    quality,
    quality_sql,
)
from matricula.queries.common_sql import filter_loads_through
from matricula.queries.season import SEASON_END, read_exports
from matricula.sources.exports import (
    EXPORTS_BY_FEED,
    MAG_CONTRACTS,
    MAG_PAYMENTS,
    read_outline,
)
from matricula.sources.warehouse import Table
from tests.support import (
    DAY1,
    DAY2,
    as_dict,
    assert_equals_sql,
    to_multiset,
    make_export_df,
    get_file_mtimes,
    run_sql,
)


@pytest.mark.parametrize(
    ("feed", "statement"),
    [(BACHELOR_FEED, loads_sql.BACHELOR_LOAD), (MASTER_FEED, loads_sql.MASTER_LOAD)],
    ids=["bachelor", "master"],
)
def test_full_reload_after_layered_load_is_idempotent(
    spark, warehouse, messy_season, feed, statement
):
    store_outline(warehouse, read_outline(spark, messy_season))
    exports = read_exports(spark, messy_season, EXPORTS_BY_FEED[feed.name])

    def load_layer(layer):
        report = load_warehouse(
            warehouse, feed, SEASON_END, exports=exports, layer=layer, run=True
        )
        report.raise_on_failure()

    for layer in ("ods", "dds", "mart"):
        load_layer(layer)
    assert_equals_sql(feed.row_counts(warehouse), messy_season, statement)
    snapshot = {table: to_multiset(warehouse.read(table)) for table in feed.tables}
    quarantine_summary = to_multiset(audits.summarize_quarantine(warehouse, feed))

    load_layer("all")
    assert {
        table: to_multiset(warehouse.read(table)) for table in feed.tables
    } == snapshot
    assert (
        to_multiset(audits.summarize_quarantine(warehouse, feed)) == quarantine_summary
    )
    assert {row.value for row in audits.check_integrity(warehouse, feed).collect()} == {
        0
    }
    assert len(feed.views(warehouse)) == 6
    assert all(spark.table(view).count() for view in feed.views(warehouse))


@pytest.fixture
def load_master(spark, warehouse):
    """Return a loader that runs the master feed through the fact table steps.

    Contracts are (code, applicant, status) tuples and payments are (id, applicant) tuples.
    """

    def load(day, contracts, payments=(), **options):
        load_metadata = {"load_date": day}
        contract_columns = (
            "contract_code",
            "applicant_code",
            "payment_status",
            "specialization",
        )
        rows_by_export = {
            MAG_CONTRACTS: [
                dict(zip(contract_columns, (*c, "Право"))) | load_metadata
                for c in contracts
            ],
            MAG_PAYMENTS: [
                {"payment_id": n, "applicant_code": a} | load_metadata
                for n, a in payments
            ],
        }
        exports = {
            export: make_export_df(spark, export, *rows)
            for export, rows in rows_by_export.items()
        }
        return load_warehouse(
            warehouse,
            MASTER_FEED,
            day,
            exports=exports,
            stop_after="payment_facts",
            **options,
        )

    return load


def get_contract_versions(warehouse):
    versions_df = warehouse.read("mag/fact_contracts")
    return to_multiset(
        versions_df.select(
            "ods_contract_code", "payment_status", "valid_from", "valid_to"
        )
    )


def test_append_only_staging_ignores_updates_but_loads_resolved_orphans(
    warehouse, load_master
):
    load_master(
        DAY1, [("K1", "A1", "waiting")], [("7", "A2")], run=True
    ).raise_on_failure()
    assert warehouse.read("mag/fact_payments").isEmpty()
    load_master(
        DAY2, [("K1", "A1", "paid"), ("K2", "A2", "paid")], run=True
    ).raise_on_failure()

    expected = [("K1", "waiting", DAY1, None), ("K2", "paid", DAY2, None)]
    assert get_contract_versions(warehouse) == to_multiset(expected)
    assert as_dict(warehouse.read("mag/fact_payments"), "payment_id", "valid_from") == {
        "7": DAY2
    }
    quarantined_df = quarantine_of(warehouse, "mag/fact_payments").read()
    assert to_multiset(quarantined_df.select("rejected_on", "reason")) == to_multiset(
        [(DAY1, "unknown applicant")]
    )


def test_dry_runs_and_backdated_runs_do_not_modify_warehouse(warehouse, load_master):
    assert not load_master(DAY2, [("K1", "A1", "paid")]).steps
    assert not os.path.exists(warehouse.root)

    load_master(DAY2, [("K1", "A1", "paid")], run=True).raise_on_failure()
    load_master(DAY2, [("K9", "A9", "paid")], run=True, layer="ods").raise_on_failure()
    mtimes_before = get_file_mtimes(warehouse.root)

    dry_run_report = load_master(
        DAY2, [(" K1", "A1", "x"), ("K2", "A1", "x"), ("", "A1", "x")]
    )
    assert ("mag_contracts", 3, 2, 1, 1, 3) in to_multiset(dry_run_report.preview)
    assert ("dim_applicants", 2, 1, 1, 2) in to_multiset(dry_run_report.impact)
    impact_df = simulate_load(warehouse, MASTER_FEED, DAY2, layer="dds")
    assert ("fact_contracts", 2, 1, 0, 2) in to_multiset(impact_df)
    with pytest.raises(BackdatedRunError):
        load_master(DAY1, [("K3", "A1", "paid")], run=True)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_backdated_nightly_load_is_not_retried(warehouse, load_master, tmp_path):
    load_master(DAY2, [("K1", "A1", "paid")], run=True).raise_on_failure()
    (result,) = run_nightly_load(
        warehouse, {"mag": str(tmp_path)}, DAY1, retry_delay=0
    )["mag"]
    assert (type(result.error), result.attempts) == (BackdatedRunError, 1)


def test_run_resumes_after_mid_step_failure(warehouse, load_master, monkeypatch):
    options = {"run": True, "staging": StagingMode.LATEST}
    load_master(DAY1, [("K1", "A1", "waiting")], **options).raise_on_failure()

    original_upsert = Table.upsert

    def upsert_and_crash(table, *args, **kwargs):
        result = original_upsert(table, *args, **kwargs)
        if table.path.endswith("fact_contracts"):
            raise OSError("cluster lost")
        return result

    with monkeypatch.context() as patch:
        patch.setattr(Table, "upsert", upsert_and_crash)
        failed_run = load_master(
            DAY2, [("K1", "A1", "paid")], run_id="second", **options
        )
    assert [step.status for step in failed_run.steps] == ["succeeded"] * 3 + ["failed"]
    assert (failed_run.steps[-1].layer, str(failed_run.steps[-1].error)) == (
        "dds",
        "cluster lost",
    )

    resumed_run = load_master(DAY2, [("K1", "A1", "paid")], run_id="second", **options)
    assert [step.status for step in resumed_run.steps] == ["skipped"] * 3 + [
        "succeeded"
    ] * 2
    expected = [("K1", "waiting", DAY1, DAY2), ("K1", "paid", DAY2, None)]
    assert get_contract_versions(warehouse) == to_multiset(expected)


def test_integrity_checks_detect_duplicates_and_orphans(warehouse, load_master):
    load_master(DAY1, [("K1", "A1", "paid")], run=True).raise_on_failure()
    fact = warehouse.table("mag/fact_contracts")
    applicants = warehouse.table("mag/dim_applicants")
    fact.replace(fact.read().union(fact.read()))
    applicants.replace(applicants.read().limit(0))

    violations_df = audits.check_integrity(warehouse, MASTER_FEED).filter("value > 0")
    actual = as_dict(violations_df, "check_name", "value")
    assert actual == {
        "repeated_ids": 1,
        "doubly_open_keys": 1,
        "unknown_applicant_code": 2,
    }


def test_integrity_checks_cover_staging_and_every_key_column(
    spark, messy_season, monkeypatch
):
    def load_and_corrupt(*args, original_load=quality.loaded_warehouse):
        warehouse = original_load(*args)
        if (criteria := warehouse.table("mag/stg_criteria")).exists():
            duplicate_df = criteria.read().limit(1)
            criteria.append(
                duplicate_df.union(duplicate_df.withColumn("criteria_id", F.lit(None)))
            )
        return warehouse

    monkeypatch.setattr(quality, "loaded_warehouse", load_and_corrupt)
    checks = quality.warehouse_integrity(spark, messy_season).collect()
    assert len({row.table_name for row in checks if "/stg_" in row.table_name}) == 9
    assert to_multiset(row for row in checks if row.value) == to_multiset(
        [("mag/stg_criteria", "repeated_keys", 1), ("mag/stg_criteria", "null_keys", 1)]
    )


def test_incremental_load_writes_only_affected_keys(warehouse, load_master):
    def read_last_write(table, *columns):
        return to_multiset(
            warehouse.table(table).read(writes=[get_last_write(table)]).select(*columns)
        )

    def get_last_write(table):
        return warehouse.table(table).state().last_write

    initial_contracts = [(f"K{n}", f"A{n}", "waiting") for n in range(50)]
    load_master(DAY1, initial_contracts, [("7", "A1")], run=True).raise_on_failure()
    ids_before = as_dict(
        warehouse.read("mag/dim_applicants"), "applicant_code", "applicant_id"
    )
    writes_before = {
        t: get_last_write(t) for t in ("mag/ods_payments", "mag/dim_programs")
    }
    changes = [(" K1", "A1", "paid"), ("K50", "A50", "paid")]
    load_master(DAY2, initial_contracts + changes, run=True).raise_on_failure()

    ods_rows = read_last_write(
        "mag/ods_contracts", "code", "payment_status", "created_on"
    )
    assert ods_rows == to_multiset([("K1", "paid", DAY1), ("K50", "paid", DAY2)])
    assert read_last_write("mag/dim_applicants", "applicant_code") == to_multiset(
        [("A50",)]
    )
    assert {table: get_last_write(table) for table in writes_before} == writes_before
    ids_after = as_dict(
        warehouse.read("mag/dim_applicants"), "applicant_code", "applicant_id"
    )
    assert ids_after.items() > ids_before.items() and len(set(ids_after.values())) == 51


def test_strict_load_fails_on_orphan_but_not_on_null_foreign_key(
    warehouse, load_master
):
    strict_options = {"run": True, "options": LoadOptions(on_orphan="fail")}
    load_master(
        DAY1, [("K1", "A1", "paid")], [("1", "A1"), ("2", None)], **strict_options
    )
    failed_run = load_master(
        DAY2, [("K2", "A1", "paid")], [("3", "A1"), ("4", "A9")], **strict_options
    )
    with pytest.raises(OrphanError, match="dds stopped at mag/fact_payments: 1 "):
        failed_run.raise_on_failure()
    assert len(get_contract_versions(warehouse)) == 2
    assert to_multiset(
        warehouse.read("mag/fact_payments").select("payment_id")
    ) == to_multiset([("1",)])


def test_second_attempt_completes_load_after_orphan_failure(spark, messy_season):
    results = loads.master_load_with_orphan_stop(spark, messy_season).collect()
    first, second = (
        {r.table_name: r[2:] for r in results if r.attempt == n} for n in (1, 2)
    )
    expected_counts = dict(run_sql(messy_season, loads_sql.MASTER_LOAD)[1])
    rule_counts = Counter(
        rule for rule, *_ in run_sql(messy_season, quality_sql.ORPHAN_REFERENCES)[1]
    )
    orphan_counts = {
        f"fact_{entity}s": rule_counts[f"{entity}_applicant"]
        for entity in ("schedule", "payment")
    }
    assert second == {
        t: ("loaded", count, orphan_counts.get(t, 0))
        for t, count in expected_counts.items()
    }
    incomplete_tables = dict.fromkeys(
        ["fact_payments", "daily_report"], ("skipped", 0, 0)
    )
    incomplete_tables["fact_schedules"] = ("failed", 0, orphan_counts["fact_schedules"])
    assert first == second | incomplete_tables


@pytest.fixture(scope="module")
def versions_of_two_runs(messy_season):
    """Return the expected (feed, entity, key, valid_from, is_current) after two half-season runs."""
    sql_by_feed = {
        "bak": loads_sql.BACHELOR_LOAD_WITH_RESTART,
        "mag": loads_sql.MASTER_LOAD_WITH_RESTART,
    }
    rows = (
        (feed, row)
        for feed, sql in sql_by_feed.items()
        for row in run_sql(messy_season, sql)[1]
    )
    return [(feed, *row[:2], row[-3], row[-1]) for feed, row in rows]


def expected_dimension_keys(season_dir, typed_table_sql):
    """Return the dimension keys from a full rebuild of the typed tables' data, by (feed, table)."""
    entity_queries = (
        typed_table_sql(f"bak_{entity}")
        for entity in ("applications", "scores", "contracts")
    )
    sql_by_feed = {
        "bak": f"""{bachelor_sql.build_layer_ctes(*entity_queries)}
            SELECT 'applicants', [code_applicant] FROM applicants
            UNION ALL SELECT 'programs', [program, specialization, city] FROM programs
            UNION ALL SELECT 'criteria', [scep, program_name]
            FROM ({typed_table_sql("bak_criteria")})""",
        "mag": f"""{master_sql.build_dimension_ctes(typed_table_sql)}
            SELECT 'applicants', [applicant_code] FROM applicants
            UNION ALL SELECT 'programs', [program_name] FROM programs
            UNION ALL SELECT 'criteria', [program_name, criteria_id::VARCHAR] FROM dim_criteria
            UNION ALL SELECT 'plans', [program_name] FROM plans""",
    }
    keys = {}
    for feed, statement in sql_by_feed.items():
        for table, key in run_sql(season_dir, statement)[1]:
            keys.setdefault((feed, f"dim_{table}"), set()).add(tuple(key))
    return keys


def expected_dimension_counts(season_dir):
    target_keys = expected_dimension_keys(
        season_dir,
        lambda export: loads_sql._typed_table_sql(export, filter_loads_through),
    )
    source_keys, program_names = (
        expected_dimension_keys(season_dir, loads_sql._upserted_table_sql),
        set(),
    )
    for keys in (target_keys, source_keys):
        program_names |= {program for program, *_ in keys["bak", "dim_programs"]}
        keys["bak", "dim_criteria"] = {
            k for k, program in keys["bak", "dim_criteria"] if program in program_names
        }
    return {
        table: tuple(
            map(
                len,
                (
                    incoming,
                    incoming - target_keys[table],
                    incoming & target_keys[table],
                    incoming | target_keys[table],
                ),
            )
        )
        for table, incoming in source_keys.items()
    }


def test_impact_preview_matches_second_run(spark, messy_season, versions_of_two_runs):
    impact = {
        row[:2]: row for row in loads.impact_preview(spark, messy_season).collect()
    }
    assert len(impact) == 15
    dimension_counts = {
        table: row[2:] for table, row in impact.items() if table[1].startswith("dim_")
    }
    assert dimension_counts == expected_dimension_counts(messy_season)
    for feed, entity in {version[:2] for version in versions_of_two_runs}:
        entity_versions = [
            version for version in versions_of_two_runs if version[:2] == (feed, entity)
        ]
        opened = sum(valid_from == SEASON_END for *_, valid_from, _ in entity_versions)
        closed = sum(not is_current for *_, is_current in entity_versions)
        assert impact[feed, f"fact_{entity}"][3:] == (
            opened - closed,
            closed,
            len(entity_versions),
        )
    report = impact["mag", "daily_report"]
    students = impact["bak", "enriched_students"]
    assert report[3:] == (report.offered, 0, 2 * report.offered)
    assert students.offered == students.would_insert == students.rows_after > 0


def test_exported_views_reflect_both_runs(spark, messy_season, versions_of_two_runs):
    rows = loads.exported_views(spark, messy_season).collect()
    view_counts = Counter(row.view_name for row in rows)
    current_counts = Counter(
        version[:2] for version in versions_of_two_runs if version[-1]
    )
    assert len(view_counts) == 12
    assert view_counts["mag_schedule_summary"] == current_counts.pop(
        ("mag", "schedules")
    )
    assert {
        key: view_counts[f"{key[0]}_{key[1][:-1]}_view"] for key in current_counts
    } == current_counts
    history = [
        row.cells.split("|") for row in rows if row.view_name == "bak_contract_history"
    ]
    assert to_multiset(
        (fields[0], fields[-3], fields[-1]) for fields in history
    ) == to_multiset(
        (key, str(valid_from), str(is_current).lower())
        for *table, key, valid_from, is_current in versions_of_two_runs
        if table == ["bak", "contracts"]
    )


def test_foreign_key_audit_raises_in_strict_mode(spark, warehouse, messy_season):
    related_tables = {
        table for fk in audits.FOREIGN_KEYS for table in (fk.child, fk.parent)
    }
    tables = {
        table: table.current(table.export.read(spark, messy_season))
        for table in related_tables
    }
    with pytest.raises(DataQualityError, match="orphans"):
        audits.audit_foreign_keys(warehouse, tables, strict=True)


@pytest.mark.parametrize("options", [{"layer": "gold"}, {"stop_after": "lunch"}])
def test_rejects_unknown_layer_or_step(warehouse, options):
    with pytest.raises(ValueError, match="choose from"):
        load_warehouse(warehouse, MASTER_FEED, DAY1, **options)


def test_retries_only_failed_step_and_logs_every_attempt(warehouse):
    calls = Counter()

    def make_step(name, num_failures):
        def action(*_):
            calls[name] += 1
            if calls[name] <= num_failures:
                raise OSError("flaky")

        return Step(name, "ods", action)

    steps = [
        make_step("steady", 0),
        make_step("flaky", 3),
        make_step("broken", 4),
        make_step("last", 0),
    ]
    run = PipelineRun(warehouse, "feed", DAY1, "night", retries=3)
    assert [result.status for result in run.execute(steps)] == [
        "succeeded",
        "succeeded",
        "failed",
    ]
    assert calls == {"steady": 1, "flaky": 4, "broken": 4}
    run_log_df = get_run_log_table(warehouse, "feed").read().select("status", "error")
    assert to_multiset(run_log_df) == {
        ("succeeded", None): 2,
        ("failed", "OSError: flaky"): 7,
    }

    replace(run, retries=0).execute(steps)
    assert calls == {"steady": 1, "flaky": 4, "broken": 5, "last": 1}


def test_feed_failure_does_not_block_other_feed(warehouse, tmp_path):
    (tmp_path / "bak").mkdir()
    input_dirs = {feed: str(tmp_path / feed) for feed in ("bak", "mag")}
    results = run_nightly_load(warehouse, input_dirs, DAY1, retry_delay=0)

    assert [(r.step, r.status, r.attempts) for r in results["mag"]] == [
        ("fetch", "failed", 4)
    ]
    assert [result.status for result in results["bak"]] == ["succeeded"] * 5
    assert to_multiset(BACHELOR_FEED.row_counts(warehouse).select("row_count")) == {
        (0,): 15
    }
