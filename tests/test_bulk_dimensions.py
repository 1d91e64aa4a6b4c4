"""Test that a table-sized batch loads dimensions in one pass and matches an incremental load."""

from matricula.plans.bachelor import dimensions, programs
from matricula.plans.bachelor.typed import APPLICATIONS, RECORD_TABLES
from matricula.plans.changes import Changes
from matricula.plans.staging import conform_to_staging_schema, staging_table_name
from matricula.sources.warehouse import Table
from tests.support import DAY1, DAY2, as_dict, to_multiset


def test_bulk_load_matches_incremental_members_and_usage_counts(
    spark, warehouse, monkeypatch
):
    def load_batch(start, end, applicant_expr, load_date):
        exprs = (
            "id AS row_id",
            "string(id DIV 2 + 1) AS id",
            f"if(id % 7 = 0, NULL, 'A' || ({applicant_expr})) AS code_applicant",
            f"if(id % 5 = 0, NULL, md5('{load_date}' || id)) AS full_name",
            f"if(id % 11 = 0, NULL, 'P' || (({applicant_expr}) DIV 500)) AS program",
        )
        staging_df = conform_to_staging_schema(
            spark.range(start, end).selectExpr(*exprs), APPLICATIONS.export
        )
        warehouse.table(staging_table_name(APPLICATIONS.export)).replace(staging_df)
        for typed_table in RECORD_TABLES:
            typed_table.load(warehouse, load_date)

    def load_dimensions(target_warehouse, load_date):
        dimensions.APPLICANT_LOADER.load(target_warehouse, load_date)
        programs._update_usage_counts(target_warehouse)
        applicants_df = target_warehouse.read(dimensions.APPLICANTS.table)
        usage_counts_df = target_warehouse.read(programs.USAGE_COUNTS_TABLE).filter(
            "uses > 0"
        )
        return to_multiset(applicants_df.drop("applicant_id")), to_multiset(
            usage_counts_df
        )

    def get_surrogate_keys():
        applicants_df = warehouse.read(dimensions.APPLICANTS.table)
        return as_dict(applicants_df, "code_applicant", "applicant_id")

    load_batch(0, 4000, "id DIV 4", DAY1)
    load_dimensions(warehouse, DAY1)
    initial_keys = get_surrogate_keys()
    load_batch(2002, 12_000, "id DIV 4 + 300", DAY2)
    with monkeypatch.context() as patched:
        patched.setattr(Table, "is_swept_by", lambda table, batch: False)
        incremental_result = load_dimensions(warehouse.sandbox(), DAY2)

    monkeypatch.delattr(Changes, "displaced")
    assert load_dimensions(warehouse, DAY2) == incremental_result
    assert get_surrogate_keys().items() > initial_keys.items()
