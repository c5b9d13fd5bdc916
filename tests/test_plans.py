"""Plan shapes that matter at scale: JVM-only reports, pruned scans, rebalanced writes."""

from __future__ import annotations

import pytest

from dayport.functions.days import day_slice
from dayport.operators.export import _writers
from dayport.plans import  runs, storage
from dayport.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_reads_two_columns_with_the_prefix_pushed(spark, tables):
    plan = _plan(storage.list_export_files(spark, tables, "lakeside-exports/data_directory/2024-04-10/"))
    assert "ReadSchema: struct<object_key:string,size_bytes:bigint>" in plan
    assert "StringStartsWith(object_key,lakeside-exports/data_directory/2024-04-10/)" in plan


def test_day_slice_writes_are_rebalanced(spark, tables):
    sliced = day_slice(read_table(spark, tables, "bookings"), "updated_at", "2024-04-10")
    assert "REBALANCE_PARTITIONS_BY_NONE" in _plan(_writers(sliced, None, rebalance=True))
