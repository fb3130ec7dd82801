"""Titles valid on a chart date, against a search through all versions."""

import datetime as dt
import os

import pytest

from trendlake.operators.categories import category_history
from trendlake.plans import inputs, queries


@pytest.mark.parametrize("how", ["inner", "left"])
def test_titles_match_a_search_through_all_versions(spark, how):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    versions = category_history(inputs.categories(spark, tables)).collect()
    want = []
    for row in inputs.cleansed(spark, tables).collect():
        found = []
        if row.trending_date is not None:
            end = dt.datetime.combine(row.trending_date, dt.time()) + dt.timedelta(days=1)
            found = [(v.title, v.valid_from) for v in versions if (v.region, v.categoryid) == (row.region, row.categoryid)
                     and row.region is not None and row.categoryid is not None
                     and v.valid_from < end and (v.valid_to is None or v.valid_to >= end)]
        want += [(*row, *title) for title in found or ([(None, None)] if how == "left" else [])]
    got = [tuple(row) for row in queries.enrich_as_of(spark, tables, how).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) and len(got) > 10


def test_a_title_counts_from_the_day_it_starts_before_midnight(spark):
    from trendlake.operators.enrich import enrich_as_of
    from trendlake.schemas import CLEANSED_COLUMNS

    midnight = dt.datetime(2024, 1, 2)
    history = [("US", 1, "old", midnight - dt.timedelta(hours=1), midnight), ("US", 1, "new", midnight, None),
               ("US", 2, None, midnight, midnight + dt.timedelta(hours=2))]
    history = spark.createDataFrame(history, "region string, categoryid long, title string, valid_from timestamp, valid_to timestamp")
    rows = spark.createDataFrame([("US", c, dt.date(2024, 1, d)) for c in (1, 2) for d in (1, 1, 2)],
                                 "region string, categoryid long, trending_date date")
    for name in CLEANSED_COLUMNS:
        rows = rows if name in rows.columns else rows.selectExpr("*", f"cast(null as string) as {name}")
    got = sorted((r.categoryid, r.trending_date.day, r.category_title) for r in enrich_as_of(rows, history).collect())
    assert got == [(1, 1, "old"), (1, 1, "old"), (1, 2, "new")]
