"""Entity resolution for applicants who registered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.identifiers import parse_person_number
from matricula.operators.dedup import union_tables
from matricula.operators.fuzzy import similar_records
from matricula.operators.graph import connected_components
from matricula.operators.joins import lookup_join
from matricula.plans.bachelor.spelling import NAME_CUTOFF
from matricula.scratch import materialize


def resolve_identity_groups(*records: DataFrame) -> DataFrame:
    """Group the applicant codes that share a national person number, directly or through others.

    Each code gets its group's smallest code and its size. Placeholders such as 0 link nothing.
    """
    person_expr = f"{parse_person_number('uniq_code')} AS person"
    identifiers = union_tables(
        df.selectExpr("code_applicant", person_expr) for df in records
    )
    identifiers = materialize(
        identifiers.filter("code_applicant IS NOT NULL").distinct(), "claims"
    )

    # Link each code to the smallest code with the same person number to avoid all-pairs edges.
    valid_identifiers = identifiers.filter("person >= 1")
    min_codes = valid_identifiers.groupBy("person").agg(
        F.min("code_applicant").alias("first_holder")
    )
    edges = lookup_join(valid_identifiers, min_codes, ["person"]).select(
        "code_applicant", "first_holder"
    )
    components = connected_components(edges).toDF("code_applicant", "group_code")

    group_sizes = components.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = lookup_join(
        identifiers.select("code_applicant").distinct(), components, ["code_applicant"]
    )
    grouped = grouped.withColumn(
        "group_code", F.coalesce("group_code", "code_applicant")
    )
    return lookup_join(grouped, group_sizes, ["group_code"]).fillna({"group_size": 1})


def find_similar_names(applicants: DataFrame) -> DataFrame:
    """Return all pairs of applicants with identical or similar names."""
    applicant_names = applicants.filter("full_name != ''").select(
        "code_applicant", "full_name"
    )
    pairs = similar_records(applicant_names, NAME_CUTOFF)
    return pairs.withColumnsRenamed({"text_a": "name_a", "text_b": "name_b"})
