"""Build admission offers by comparing exam scores with the admission criteria."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.operators.dedup import keep_first, union_tables
from matricula.operators.history import get_current_versions
from matricula.operators.joins import lookup_join
from matricula.plans.bachelor.dimensions import PROGRAM_KEY
from matricula.plans.bachelor.typed import SCORES, Records
from matricula.scratch import materialize

_CHOICE_KEY = ("code_applicant", *PROGRAM_KEY, "priority")


def build_offer_list(
    facts: Records, applicants: DataFrame, criteria: DataFrame
) -> DataFrame:
    """Return each applicant's highest-priority choice that meets the program's score threshold.

    The threshold is the maximum numeric criterion for the program name, and a choice is scored by
    its best exam result. `place` ranks applicants by score among those offered the same program,
    specialization and campus; ties share a rank.
    """
    criterion_expr = SCORES.rules["rank2"]("criteria_value")
    thresholds = criteria.groupBy(F.col("program_name").alias("program")).agg(
        F.expr(f"max({criterion_expr}) AS criterion")
    )
    eligible_choices = lookup_join(
        _get_ranked_choices(facts), thresholds, ["program"], "inner"
    ).filter("points >= criterion")
    offers = materialize(
        keep_first(eligible_choices, ["code_applicant"], ["priority", "app_id"]),
        "offers",
    )
    names = applicants.select("code_applicant", "full_name")
    return lookup_join(_with_program_rank(offers), names, ["code_applicant"]).select(
        "code_applicant",
        "full_name",
        "app_id",
        "priority",
        *PROGRAM_KEY,
        "points",
        "criterion",
        "place",
        "has_contract",
    )


def _get_ranked_choices(facts: Records) -> DataFrame:
    """Return ranked choices that have an application. Facts are unioned to avoid join fan-out."""
    combined_facts = union_tables(
        [
            get_current_versions(facts.applications).select(*_CHOICE_KEY, "app_id"),
            get_current_versions(facts.scores).select(*_CHOICE_KEY, "rank2"),
            get_current_versions(facts.contracts).selectExpr(
                *_CHOICE_KEY, "true AS signed"
            ),
        ]
    )
    agg_exprs = [
        "min(app_id) AS app_id",
        "max(rank2) AS points",
        "count(signed) > 0 AS has_contract",
    ]
    choices = (
        combined_facts.filter("priority >= 1")
        .groupBy(*_CHOICE_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
    return choices.filter("app_id IS NOT NULL")


def _with_program_rank(offers: DataFrame) -> DataFrame:
    """Add `place`, ranking distinct scores to avoid shuffling a program's offers into one task."""
    group_keys = [*PROGRAM_KEY, "points"]
    score_window = Window.partitionBy(*PROGRAM_KEY).orderBy(F.desc("points"))
    rank = F.sum("count").over(score_window) - F.col("count") + 1
    return lookup_join(
        offers,
        offers.groupBy(*group_keys).count().select(*group_keys, rank.alias("place")),
        group_keys,
    )
