"""Tests that loads capture high watermarks (maximum ID and latest date) during the write."""

import pytest

from matricula.plans.changes import Changes
from matricula.plans.star import BackdatedRunError, Dimension, Fact
from tests.support import DAY1, DAY2, DAY3, make_df
from tests.test_buckets import numbered


@pytest.mark.parametrize("buckets", [0, 2])
def test_watermarks_update_without_rereading_written_rows(
    spark, warehouse, monkeypatch, buckets
):
    warehouse.buckets = buckets
    fact = Fact("fact", "id", "k", attributes=("v",), tracked=("v",))
    dimension = Dimension("members", "id", ("k",), bucketed=True)

    def load(df, day):
        for spec in (fact, dimension):
            spec.load(warehouse, df, day)

    load(numbered(spark, 0, 5).filter("k IS NULL"), DAY1)
    with monkeypatch.context() as patched:
        patched.delattr(Changes, "rows")
        load(numbered(spark, 0, 50), DAY1)
        load(numbered(spark, 40, 70, value="int(NULL)"), DAY2)
    load(numbered(spark, 0, 10), DAY3)

    for spec, expected_count in ((fact, 80), (dimension, 70)):
        table = warehouse.table(spec.table)
        ids = {row.id for row in table.read().collect()}
        assert (len(ids), max(ids)) == (
            expected_count,
            table.state().progress["last_id"],
        )
    fact.refuse_if_backdated(warehouse, DAY2)
    with pytest.raises(BackdatedRunError):
        fact.refuse_if_backdated(warehouse, DAY1)


def test_null_natural_key_keeps_its_surrogate_key(spark, warehouse):
    dimension = Dimension("members", "id", ("k",))
    (initial_row,) = dimension.load(
        warehouse, make_df(spark, "k string", [(None,)]), DAY1
    ).collect()
    rows = dimension.load(
        warehouse, make_df(spark, "k string", [(None,), ("a",)]), DAY2
    ).collect()
    ids = {row.k: row.id for row in rows}
    assert ids["a"] > ids[None] == initial_row.id
