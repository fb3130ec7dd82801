"""Physical plans: pruned scans, broadcast dimension joins, partition pruning, no Python evaluation."""

import inspect

import pytest

from support import data_dir
from trendlake.plans import jobs, queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_popular_categories_reads_only_needed_columns_and_broadcasts(spark):
    plan = plan_text(queries.popular_categories(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "trending_rows" in line]
    assert scans and all("description" not in s and "tags" not in s for s in scans)


def test_cleansed_table_prunes_partitions(spark):
    base = data_dir("sf0.01")
    lake = jobs.scratch_lake(spark, "plan-test")
    table = jobs.write_cleansed(queries.inputs.cleansed(spark, base), lake)
    df = jobs.read_cleansed(spark, table).where("region = 'US' AND trending_date = DATE '2024-03-01'")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(region" in plan and "(region" in plan and "trending_date" in plan


@pytest.mark.parametrize("name", sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                                        if f.__module__ == queries.__name__))
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(queries, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
