from matricula.plans.changes import Changes
from tests.support import to_multiset, get_final_plan
from tests.test_buckets import NO_BROADCAST, numbered


def test_large_upsert_finds_overwritten_rows_with_single_join(
    spark, warehouse, set_options
):
    set_options(NO_BROADCAST)
    table = warehouse.table("t")
    table.upsert(numbered(spark, 0, 3000), ["k"], bucket_by=["k"])
    table.upsert(numbered(spark, 2000, 4000, value=1), ["k"])
    table.upsert(numbered(spark, 1000, 20_000, value=2), ["k"])

    overwritten_df = Changes.since(table, 2).displaced(["k"])
    assert to_multiset(overwritten_df) == to_multiset(
        (f"K{n}", int(n >= 2000)) for n in range(1000, 4000)
    )
    plan = get_final_plan(overwritten_df)
    assert "Exchange" not in plan and "Aggregate" not in plan
