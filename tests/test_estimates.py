"""Tests comparing sketches with exact counts and evaluating models on held-out contracts."""

import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from matricula.plans import models
from matricula.plans.bachelor import estimates
from matricula.plans.bachelor import typed as bachelor_typed
from matricula.plans.master import typed as master_typed
from matricula.plans.staging import conform_to_staging_schema
from matricula.queries import bachelor, bachelor_sql, master_sql
from matricula.queries.common_sql import clean_bachelor_text
from matricula.queries.models import contract_totals, payment_likelihood
from matricula.sources.exports import BAK_APPLICATIONS
from tests.support import (
    DAY1,
    DAY2,
    as_dict,
    assert_equals_sql,
    to_multiset,
    make_export_df,
    run_sql,
)


def test_small_programs_are_counted_exactly(spark, messy_season):
    exact_sql = f"""
    WITH a AS (SELECT {clean_bachelor_text("program")} AS program, {clean_bachelor_text("code_applicant", 50)} AS code,
                      load_date FROM bak_applications WHERE code IS NOT NULL)
    SELECT a.program, a.load_date, count(DISTINCT b.code) AS applicants_so_far
    FROM a JOIN a AS b ON a.program = b.program AND b.load_date <= a.load_date GROUP BY ALL"""
    assert_equals_sql(
        bachelor.approx_applicant_counts(spark, messy_season), messy_season, exact_sql
    )


def test_large_programs_are_estimated_from_bounded_size_sketches(spark, warehouse):
    def load_batch(load_date, start, end, partitions):
        columns = (
            "'P' AS program",
            "id AS code_applicant",
            f"DATE '{load_date}' AS load_date",
        )
        df = spark.range(start, end, numPartitions=partitions).selectExpr(*columns)
        estimates.update_applicant_sketches(
            warehouse, conform_to_staging_schema(df, BAK_APPLICATIONS)
        )
        return as_dict(
            estimates.applicants_so_far(warehouse), "load_date", "applicants_so_far"
        )

    load_batch(DAY1, 0, 100_000, partitions=1)
    counts = load_batch(DAY2, 50_000, 300_000, partitions=2)
    assert counts == pytest.approx({DAY1: 100_000, DAY2: 300_000}, rel=0.04)
    assert load_batch(DAY2, 50_000, 200_000, partitions=7) == counts
    assert (
        warehouse.read(estimates.SKETCH_TABLE)
        .filter("length(sketch) > 66000")
        .isEmpty()
    )


def assert_close_in_rank(row, values):
    values = sorted(values)
    assert row.scores == len(values)
    for quantile, estimate in zip((0.1, 0.5, 0.9), (row.p10, row.p50, row.p90)):
        assert estimate in values
        assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
        assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


@pytest.mark.parametrize("season", ["messy_season", "sample_season"])
def test_approx_quantiles_are_within_rank_tolerance(request, spark, season):
    folder = request.getfixturevalue(season)
    ranks_sql = f"SELECT program, list(rank2) FROM ({bachelor_sql.SCORE_VIEW}) WHERE rank2 IS NOT NULL"
    scores_by_program = dict(run_sql(folder, f"{ranks_sql} GROUP BY ALL")[1])
    actual = bachelor.approx_score_quantiles(spark, folder).collect()
    assert sorted(row.program for row in actual) == sorted(scores_by_program)
    for row in actual:
        assert_close_in_rank(row, scores_by_program[row.program])


def test_payment_model_meets_auc_threshold_on_holdout(spark, sample_season):
    scored_df = payment_likelihood(spark, sample_season)
    holdout_sql = f"""SELECT code, payment_status <> 'Не оплачен' AS paid
                FROM ({master_sql.TYPED_CONTRACT_UPSERT}) WHERE created_on > DATE '2025-07-15'"""
    assert_equals_sql(scored_df, sample_season, holdout_sql)

    rows = scored_df.collect()
    paid, unpaid = (
        [row.probability for row in rows if row.paid is label]
        for label in (True, False)
    )
    auc = statistics.fmean((p > u) + (p == u) / 2 for p in paid for u in unpaid)
    assert auc >= 0.65
    assert models.compute_roc_auc(scored_df) == pytest.approx(auc)


def test_total_model_outperforms_median_baseline(spark, sample_season):
    _, contracts = run_sql(
        sample_season,
        f"SELECT dogovor, total, load_date FROM ({bachelor_sql.TYPED_CONTRACTS})",
    )
    train_totals = {
        k: t for k, t, day in contracts if t is not None and day <= date(2025, 7, 21)
    }
    rows = contract_totals(spark, sample_season).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        c[:2] for c in contracts if c[0] not in train_totals
    )

    median = statistics.median(train_totals.values())
    labeled = [r for r in rows if r.total is not None]
    error = sum(abs(float(row.total) - row.estimate) for row in labeled)
    assert error <= 0.75 * float(sum(abs(row.total - median) for row in labeled))


def make_typed_df(spark, table, column, values):
    return table.clean(
        make_export_df(spark, table.export, *({column: value} for value in values))
    )


@pytest.mark.parametrize("statuses", [[], ["Не оплачен"] * 3, ["Оплачен"]])
def test_payment_model_handles_insufficient_training_data(spark, tmp_path, statuses):
    path = str(tmp_path / "model")
    table = master_typed.CONTRACTS
    models.train_payment_model(
        make_typed_df(spark, table, "payment_status", statuses), path
    )
    test_df = make_typed_df(spark, table, "semester_cost", [None, "0", "-5", "1e15"])
    predictions = models.predict_payment_probabilities(test_df, path).collect()
    assert [0 < row.probability < 1 for row in predictions] == [True] * 4


@pytest.mark.parametrize(
    ("totals", "expected"), [([], 0), (["500"], 500), (["-7", "0", "7"], 0)]
)
def test_total_model_handles_insufficient_training_data(
    spark, tmp_path, totals, expected
):
    path = str(tmp_path / "model")
    table = bachelor_typed.CONTRACTS
    models.train_total_model(make_typed_df(spark, table, "total", totals), path)
    test_df = make_typed_df(spark, table, "ege", [None, "2000000000"])
    predictions = [
        row.estimate for row in models.predict_totals(test_df, path).collect()
    ]
    assert all(map(math.isfinite, predictions))
    assert predictions == pytest.approx([expected] * 2, abs=1e-6)
