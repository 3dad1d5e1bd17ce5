"""Jobs on tables without rows give no rows, with their usual columns."""

from __future__ import annotations

import pytest

from roadpulse.operators import paging
from roadpulse.plans.workspace import new_run_dir


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    path = new_run_dir(spark, "empty-tables")
    for name in ("delivery_files", "accident_reports", "landed_days"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def test_a_page_is_the_same_with_and_without_numbering(spark):
    mart = spark.createDataFrame([(i % 7 or None, i, "x") for i in range(200)], "a int, b int, c string").repartition(5)
    for offset, limit in ((0, 10), (35, 100), (195, 10), (500, 3), (5, 0)):
        whole = paging.page(paging.numbered(mart, ["a", "b"]), offset, limit).collect()
        assert paging.top_page(mart, ["a", "b"], offset, limit).collect() == whole
