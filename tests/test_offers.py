"""Test the admission offer list against hand-computed results for synthetic applicants."""

from decimal import Decimal

from matricula.plans.bachelor.offers import build_offer_list
from matricula.plans.bachelor.typed import Records
from tests.support import to_multiset, make_df

CHOICE_SCHEMA = "code_applicant string, program string, priority int"


def test_offers_highest_priority_choice_meeting_score_threshold(spark):
    def make_fact_df(extra_schema, *rows):
        default_exprs = (
            "string(NULL) AS specialization",
            "string(NULL) AS city",
            "true AS is_current",
        )
        return make_df(spark, CHOICE_SCHEMA + extra_schema, rows).selectExpr(
            "*", *default_exprs
        )

    scores_by_choice = {
        ("A", "Право", 1): [249],
        ("A", "Аудит", 2): [150, 249],
        ("B", "Аудит", 1): [249],
        ("C", "Аудит", 0): [300],
        ("C", "Аудит", 3): [200],
        ("D", "Дизайн", 1): [300],
        ("E", "Право", 1): [None],
    }
    application_rows = [
        (*choice, f"{choice[0]}{choice[2]}{suffix}")
        for choice in scores_by_choice
        for suffix in "ba"
    ]
    score_rows = [
        (*choice, score and Decimal(score))
        for choice, scores in scores_by_choice.items()
        for score in scores
    ]
    facts = Records(
        make_fact_df(", app_id string", *application_rows),
        make_fact_df(", rank2 decimal(10, 4)", *score_rows),
        make_fact_df("", ("A", "Право", 1), ("B", "Аудит", 1)),
    )
    criteria_rows = [
        ("Право", "90"),
        ("Право", "250,0"),
        ("Аудит", "200"),
        ("Дизайн", "собеседование"),
    ]
    criteria_df = make_df(
        spark, "program_name string, criteria_value string", criteria_rows
    )
    applicants_df = make_df(
        spark, "code_applicant string, full_name string", zip("ABCDE", "abcde")
    )

    assert to_multiset(
        build_offer_list(facts, applicants_df, criteria_df).drop(
            "specialization", "city"
        )
    ) == to_multiset(
        [
            ("A", "a", "A2a", 2, "Аудит", 249, 200, 1, False),
            ("B", "b", "B1a", 1, "Аудит", 249, 200, 1, True),
            ("C", "c", "C3a", 3, "Аудит", 200, 200, 3, False),
        ]
    )
