"""Connected components of edges."""

from __future__ import annotations

import time

from dayport.llm.components import connected_components


def _shuffle_files(spark) -> set[str]:
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in manager.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}


def test_rounds_leave_no_shuffles_on_disk(spark):
    before = _shuffle_files(spark)
    found = connected_components(spark.range(60).selectExpr("id AS a", "id + 1 AS b").where("a % 10 < 9"))
    end = time.monotonic() + 20
    while (left := _shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left
    for _ in range(2):
        assert {r.node: r.component for r in found.collect()} == {n: n // 10 * 10 for n in range(60)}
