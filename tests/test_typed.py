"""Tests for typed tables: deduplication, quarantine and column pruning."""

import re

import pytest
from pyspark.sql import functions as F

from matricula.plans.bachelor import typed as bachelor
from matricula.plans.master import typed as master
from matricula.plans.quarantine import quarantine_of
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    as_dict,
    to_multiset,
    make_export_df,
    get_final_plan,
)


def payments(spark, *rows):
    columns = ("payment_id", "payment_amount", "load_date")
    return make_export_df(
        spark, master.PAYMENTS.export, *(dict(zip(columns, row)) for row in rows)
    )


def test_bachelor_keeps_earliest_row_and_quarantines_invalid_keys(spark, warehouse):
    rows = [
        ("00-7", "late load", DAY2),
        ("7.0", "early load", DAY1),
        ("nan", "keyless", DAY1),
    ]
    records = (dict(zip(("id", "city", "load_date"), row)) for row in rows)
    table = bachelor.APPLICATIONS
    stored_df = table.rebuild(warehouse, make_export_df(spark, table.export, *records))

    assert as_dict(stored_df, "app_id", "city") == {"00-000000007": "early load"}
    quarantined_df = quarantine_of(warehouse, table.table).read()
    assert as_dict(quarantined_df, "city", "reason") == {"keyless": "unreadable key"}


def test_master_correction_applies_only_when_raw_key_is_new(spark):
    raw_df = payments(spark, ("7", "1", DAY1), ("007", "2", DAY2), ("7", "3", DAY3))
    assert to_multiset(
        master.PAYMENTS.current(raw_df).select("payment_id", "payment_amount")
    ) == to_multiset([(7, 2)])
    versions_df = master.PAYMENTS.over_time(raw_df).select(
        "payment_amount", "valid_from", "valid_to"
    )
    assert to_multiset(versions_df) == to_multiset([(1, DAY1, DAY2), (2, DAY2, None)])


def test_upsert_loads_is_idempotent_and_atomic(spark, warehouse):
    def upsert(raw_df):
        stored_df = master.PAYMENTS.upsert_loads(warehouse, raw_df)
        return to_multiset(
            stored_df.select("payment_id", "payment_amount", "created_on", "updated_on")
        )

    upsert(payments(spark, ("1", "10", DAY1), ("1", "11", DAY2), ("2", "20", DAY2)))
    last_load_df = payments(spark, ("1", None, DAY3), ("3", "30", DAY3))
    expected = to_multiset(
        [(1, None, DAY1, DAY3), (2, 20, DAY2, DAY2), (3, 30, DAY3, DAY3)]
    )
    assert upsert(last_load_df) == upsert(last_load_df) == expected

    rows_before = to_multiset(warehouse.read(master.PAYMENTS.table))
    with pytest.raises(Exception, match="boom"):
        upsert(
            last_load_df.withColumn(
                "payment_name", F.raise_error("boom").cast("string")
            )
        )
    assert to_multiset(warehouse.read(master.PAYMENTS.table)) == rows_before


def test_unused_columns_are_pruned(spark, set_options, messy_season):
    set_options({"spark.sql.maxMetadataStringLength": "1000"})
    raw_df = master.CONTRACTS.export.read(spark, messy_season)
    plan = get_final_plan(master.CONTRACTS.current(raw_df).select("total_sum"))
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == ["row_id", "load_date", "contract_code", "total_sum"]
