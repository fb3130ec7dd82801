"""Every landed entry is accounted for, and a layer that loses rows fails the check."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from trendlake.operators import reconcile as R
from trendlake.plans import inputs, jobs

T0 = dt.datetime(2024, 1, 1)


def test_published_rows_are_those_of_the_daily_refresh(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = {r.region: r for r in jobs.reconcile_layers(spark, tables).collect()}
    summary = {r.region: r.n for r in jobs.daily_refresh(spark, tables).groupBy("region").agg(F.sum("rows").alias("n")).collect()}
    assert {region: r.published_rows for region, r in rows.items() if r.published_rows} == summary
    # An ingest that loses its rows fails the check.
    pages, raw = inputs.pages(spark, tables), inputs.raw_rows(spark, tables)
    with pytest.raises(Exception, match="counts don't balance"):
        R.reconciled(R.page_items(pages), raw.limit(0), raw, inputs.categories(spark, tables)).collect()


def test_each_loss_counts_at_its_step(spark, tmp_path):
    # Made-up pages: one lands twice, one is too long and holds items without a thumbnail, one is an error with items.
    def page(number, path, items, **more):
        return number, f"landing/{path}/page.json", T0, T0 + dt.timedelta(hours=number), json.dumps({"items": items, **more})

    good = {"id": "v", "snippet": {"categoryId": "10", "thumbnails": {"default": {"url": "u"}}}, "statistics": {}}
    pages = [page(1, "region=US/a", [good] * 3), page(2, "region=US/a", [good] * 2), page(3, "region=US/b", [good] * 48 + [{"id": "v"}] * 6),
             page(4, "region=US/c", [good] * 51, error={}), page(5, "lost", [good]), page(6, "region=FR/a", [])]
    spark.createDataFrame(pages, "page_id long, path string, fetched_at timestamp, landed_at timestamp, body string") \
        .write.parquet(f"{tmp_path}/chart_pages.parquet")
    raw = inputs.raw_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    raw.limit(3).withColumns({"file_path": F.lit("raw/region=SE/x.csv"), "categoryId": F.lit("10")}).write.parquet(f"{tmp_path}/trending_rows.parquet")
    cats = [(1, "landing/categories/US_category_details.json", T0, json.dumps({"items": [{"id": "10", "snippet": {"title": "Music"}}]}))]
    spark.createDataFrame(cats, "doc_id long, path string, landed_at timestamp, body string").write.parquet(f"{tmp_path}/category_docs.parquet")
    got = {r.region: tuple(r)[1:] for r in jobs.reconcile_layers(spark, str(tmp_path)).collect()}
    # landed, superseded, over the limit, rejected, ingested, from files, unmatched, published
    assert got == {"US": (110, 3, 5, 52, 50, 0, 0, 50), None: (1, 0, 0, 0, 1, 0, 1, 0), "SE": (0, 0, 0, 0, 0, 3, 3, 0)}
