"""Test that a batch as large as its fact table is versioned (SCD2) within each bucket."""

from matricula.plans import star
from matricula.plans.star import Fact
from matricula.sources.warehouse import Table
from tests.support import DAY1, DAY2, to_multiset
from tests.test_buckets import NO_BROADCAST, numbered, get_shuffles


def test_bulk_load_avoids_materialization_and_shuffle(
    spark, warehouse, set_options, monkeypatch
):
    def upsert_with_shuffle_check(
        table, df, key, original_upsert=Table.upsert, **kwargs
    ):
        assert not get_shuffles(df.repartition(warehouse.buckets, "k"))
        return original_upsert(table, df, key, **kwargs)

    set_options(NO_BROADCAST)
    fact = Fact("fact", "id", "k", attributes=("v",), tracked=("v",))
    fact.load(warehouse, numbered(spark, 0, 3000), DAY1)
    source_df = numbered(spark, 1000, 20_000, value="if(id < 2000, 0, NULL)")
    batch_df = warehouse.table("batch").append(source_df, bucket_by=["k"])
    monkeypatch.delattr(star, "materialize")
    monkeypatch.setattr(Table, "upsert", upsert_with_shuffle_check)
    fact.load_from(warehouse, batch_df, batch_df, DAY2)

    expected = [(f"K{n}", 0, DAY1, None, True) for n in range(2000)]
    expected += [(f"K{n}", 0, DAY1, DAY2, False) for n in range(2000, 3000)]
    expected += [(f"K{n}", None, DAY2, None, True) for n in range(2000, 20_000)]
    versions = warehouse.read("fact").collect()
    assert to_multiset(row[1:] for row in versions) == to_multiset(expected)
    assert len({row.id for row in versions}) == len(expected)
