"""Test that a batch as large as its typed table reuses only the stored rows' creation dates."""

from matricula.functions.text import trim_text
from matricula.plans.staging import conform_to_staging_schema, staging_table_name
from matricula.plans.typed import TypedTable
from matricula.sources.exports import BAK_SCORES
from tests.support import DAY1, DAY2, to_multiset

NAMES_TABLE = TypedTable(
    BAK_SCORES, ("nomer",), dict.fromkeys(["nomer", "full_name"], trim_text)
)


def test_bulk_typed_load_does_not_compute_batch_keys(spark, warehouse, monkeypatch):
    def load_batch(start, end, name_expr, load_date):
        exprs = ("id AS row_id", "string(id) AS nomer", f"{name_expr} AS full_name")
        staging_df = conform_to_staging_schema(
            spark.range(start, end).selectExpr(*exprs), BAK_SCORES
        )
        warehouse.table(staging_table_name(BAK_SCORES)).replace(staging_df)
        NAMES_TABLE.load(warehouse, load_date)

    load_batch(0, 2000, "'Old'", DAY1)
    monkeypatch.delattr(TypedTable, "keys")
    load_batch(1000, 8000, "NULL", DAY2)

    expected = [(str(n), "Old", DAY1, DAY1) for n in range(1000)]
    expected += [
        (str(n), None, DAY1 if n < 2000 else DAY2, DAY2) for n in range(1000, 8000)
    ]
    stored_df = warehouse.read(NAMES_TABLE.table).select(
        *NAMES_TABLE.columns, "created_on", "updated_on"
    )
    assert to_multiset(stored_df) == to_multiset(expected)
