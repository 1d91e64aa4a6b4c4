"""Tests for shuffle behavior when loading tables too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from matricula.operators import fuzzy
from matricula.operators.joins import split_by_key
from matricula.operators.merge import summarize_batch_by_key
from matricula.plans.bachelor import facts, marts
from matricula.plans.bachelor.typed import SCORES, Records
from matricula.plans.staging import stage_export
from matricula.plans.star import Fact
from matricula.sources.warehouse import Table
from tests.support import (
    DAY1,
    to_multiset,
    make_export_df,
    get_final_plan,
    make_df,
    get_plan_metrics,
)
from tests.test_buckets import get_shuffles
from tests.test_fuzzy import CUTOFF, USES_SCHEMA, brute_force_closest, make_vocabulary


@pytest.fixture(autouse=True)
def no_broadcasts(set_options):
    set_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("last", [False, True])
def test_only_rows_with_duplicate_keys_are_shuffled(spark, last):
    rows = [(f"K{n % 2000}" if n % 1000 else None, n) for n in range(2020)]
    summary_df = summarize_batch_by_key(
        None, make_df(spark, "k string, n int", rows), ["k"], ["n"], last
    )
    assert to_multiset(summary_df.select("row.*")) == to_multiset(
        dict(rows if last else rows[::-1]).items()
    )
    assert sum(get_plan_metrics(summary_df, "Exchange", "shuffleRecordsWritten")) < 50


def test_split_by_key_avoids_shuffle(spark, set_options):
    set_options({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = spark.range(5003).select(F.nullif("id", F.lit(7)).alias("k"), "id")
    matched_df, unmatched_df = split_by_key(df, spark.range(5000).toDF("k"), ["k"])
    assert (matched_df.count(), to_multiset(unmatched_df.select("id"))) == (
        4999,
        to_multiset(zip([7, 5000, 5001, 5002])),
    )
    assert not get_shuffles(matched_df) and not get_shuffles(unmatched_df)


def make_fact_df(spark, fact, num_rows):
    """Build a fact DataFrame with priority 1 and the 1-based row number in all other columns."""
    exprs = {column: "string(id + 1)" for column in (fact.key, *fact.attributes)} | {
        "priority": 1
    }
    return spark.range(num_rows).selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def test_student_mart_does_not_shuffle_choices_of_applicants_without_contracts(spark):
    records = Records(
        *(make_fact_df(spark, fact, n) for fact, n in zip(facts.FACTS, (3000, 3000, 1)))
    )
    overrides = {
        "is_current": F.lit(True),
        "priority": F.expr("if(program = '2', 2, 1)"),
    }
    schema = "code_applicant string, full_name string, uniq_code string"
    applicants_df = make_df(
        spark, schema, [("1", "A", "77"), ("2", "A", "77"), ("3", "B", "78")]
    )
    students_df = marts.enriched_students(
        records.map(lambda df: df.withColumns(overrides)), applicants_df
    )
    assert max(get_plan_metrics(students_df, "Exchange", "shuffleRecordsWritten")) < 20
    assert to_multiset(
        students_df.select("dogovor", "prog_p1", "prog_p2")
    ) == to_multiset([("1", "1", "2")])


def test_applicant_id_lookup_does_not_shuffle_bucketed_rows(
    spark, warehouse, set_options, monkeypatch
):
    set_options({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    captured_dfs = []
    monkeypatch.setattr(
        Fact, "load", lambda fact, warehouse, df, load_date: captured_dfs.append(df)
    )
    program_columns = dict.fromkeys(facts.PROGRAM_KEY, F.lit("P"))

    def write_bucketed(fact):
        df = make_fact_df(spark, fact, 2000).withColumns(program_columns)
        return warehouse.table(fact.key).append(df, bucket_by=[fact.key])

    records = Records(*map(write_bucketed, facts.FACTS))
    applicants_df = spark.range(3000).selectExpr(
        "string(id) AS code_applicant", "-id AS applicant_id"
    )
    programs_df = spark.range(1).toDF("program_id").withColumns(program_columns)
    facts.load_facts(warehouse, records, applicants_df, programs_df, DAY1, records)
    assert len(captured_dfs) == 3
    for joined_df in captured_dfs:
        assert not any("priority" in plan for plan, _ in get_shuffles(joined_df))
        assert joined_df.filter("applicant_id = -int(code_applicant)").count() == 2000


def test_typed_load_shuffles_and_sorts_staged_rows_once(spark, warehouse, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        Table, "upsert", lambda table, df, key, **kwargs: captured_dfs.append(df)
    )
    export_df = make_export_df(
        spark, SCORES.export, {"nomer": "1"}, {"nomer": "1 "}, {"nomer": "2"}
    )
    stage_export(warehouse, SCORES.export, export_df)
    SCORES.load(warehouse, DAY1)
    plan = get_final_plan(captured_dfs[0])
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)
    assert to_multiset(captured_dfs[0].select("nomer")) == to_multiset(zip("12"))


def test_cutoff_search_shuffles_only_keys_of_unresolved_spellings(spark, monkeypatch):
    def with_key_in_spy(keys_df, *args, with_key_in=fuzzy.with_key_in):
        shuffled_dfs.append(keys_df)
        return with_key_in(keys_df, *args)

    shuffled_dfs = []
    values = [
        text + suffix
        for text in make_vocabulary(1)[::9]
        for suffix in ("вага", "вага.")
    ]
    values.append("Прикладная ботаника")
    monkeypatch.setattr(fuzzy, "with_key_in", with_key_in_spy)
    frequencies_df = make_df(spark, USES_SCHEMA, [("f", value, 1) for value in values])
    result_df = fuzzy.spelling_map(frequencies_df, CUTOFF, tile_rows=16).select(
        "value", "closest"
    )
    assert to_multiset(result_df) == to_multiset(
        (value, brute_force_closest(value, values)) for value in values
    )
    assert shuffled_dfs[-1].count() < 100
