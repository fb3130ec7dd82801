"""Queries without an exact result, checked against brute-force answers."""

import math

import pytest

from pyspark.sql import functions as F

from support import data_dir, duckdb_rows
from trendlake.plans import jobs, queries
from trendlake.plans import reference_sql as R


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimates_within_five_percent(spark, sf):
    base = data_dir(sf)
    got = {(r["region"], r["month"]): r for r in queries.approx_distinct_videos(spark, base).collect()}
    cols, exact = duckdb_rows(base, R.APPROX_DISTINCT_VIDEOS_SQL)
    assert len(got) == len(exact)
    for row in exact:
        d = dict(zip(cols, row))
        est = got[(d["region"], d["month"])]
        for c in ("videos_est", "channels_est"):
            assert abs(est[c] - d[c]) <= 0.05 * d[c]


def test_quantiles_within_rank_tolerance(spark):
    base = data_dir("odd")
    sql = R.WITH_LATEST + "SELECT region, categoryid, list_sort(list(views)) AS v FROM latest WHERE views IS NOT NULL GROUP BY ALL"
    cols, groups = duckdb_rows(base, sql)
    values = {(g[0], g[1]): g[2] for g in groups}
    got = queries.approx_view_quantiles(spark, base).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[(r["region"], r["categoryid"])]
        n = len(vals)
        assert r["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(k - target) <= tol for k in ranks)


def test_pivot_columns_add_up_to_rows(spark):
    base = data_dir("sf0.01")
    pivot = queries.category_pivot_by_day(spark, base)
    counts = [c for c in pivot.columns if c not in ("region", "trending_date")]
    total = pivot.select("region", "trending_date", sum(F.col(f"`{c}`") for c in counts).alias("n"))
    daily = {(r["region"], r["trending_date"]): r["rows"] for r in queries.regional_trends(spark, base).collect()}
    assert {(r["region"], r["trending_date"]): r["n"] for r in total.collect()} == daily


def test_evolved_schema_keeps_old_rows_readable(spark):
    base = data_dir("sf0.01")
    table = jobs.evolve_analytics_schema(spark, base)
    assert {"tag_count", "like_rate"} <= set(table.columns)
    assert table.count() == queries.enrich_videos(spark, base).count()
    assert table.where(F.col("tag_count").isNull()).count() > 0
    assert table.where(F.col("tag_count").isNotNull()).count() > 0


def test_pruned_tag_pairs_equal_unpruned(spark):
    from trendlake.operators import videos as V
    from trendlake.plans import inputs
    for sf in ("sf0.01", "odd"):
        cleansed = inputs.cleansed(spark, data_dir(sf))
        for k in (5, 100):
            pruned = [tuple(r) for r in V.tag_pairs(cleansed, k, prune=True).collect()]
            full = [tuple(r) for r in V.tag_pairs(cleansed, k, prune=False).collect()]
            assert sorted(pruned) == sorted(full)
