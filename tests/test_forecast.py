"""Forecasts beat unchanged views, know nothing of the future, and come from the saved model."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from trendlake.operators import forecast as FC
from trendlake.plans import inputs, jobs

DAY = dt.date(2024, 1, 10)
T0 = dt.datetime(2024, 1, 9)


def test_forecast_is_better_than_unchanged_views(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = jobs.forecast_views(spark, tables, cutoff="2024-04-01")
    error, unchanged, odd = found.agg(F.avg(FC.error_of(F.col("forecast"))), F.avg(FC.error_of(F.col("views"))),
                                      F.count_if(F.expr("forecast is null or forecast < 0 or isnan(forecast)"))).first()
    assert error < 0.6 * unchanged and odd == 0


def test_later_views_change_no_forecast(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    views = FC.daily_views(inputs.cleansed(spark, tables))
    last = views.agg(F.max("trending_date")).first()[0]
    changed = views.withColumn("views", F.when(F.col("trending_date") == last, 7).otherwise(F.col("views")))
    got = []
    for table in (views, changed):
        rows = FC.with_next_date(table)
        rate = FC.fit_rate(rows.where(F.col("next_date") < "2024-06-01"))
        got.append(sorted(tuple(r) for r in FC.forecast_views(rows, rate).select("video_id", "trending_date", "forecast").collect()
                          if r.trending_date < last))
    assert got[0] == got[1] and got[0]


def test_small_and_odd_rows(spark):
    rows = [("a", DAY, 100, T0), ("a", DAY + dt.timedelta(days=2), 150, None), ("b", DAY, 0, None),
            ("b", DAY + dt.timedelta(days=1), 0, None), ("c", DAY, 5, T0 + dt.timedelta(days=9)), ("c", DAY + dt.timedelta(days=1), 9, None)]
    dated = FC.with_next_date(spark.createDataFrame(rows, "video_id string, trending_date date, views long, published timestamp"))
    assert {r.video_id: round(r.age, 3) for r in dated.collect()} == {"a": 1.0, "b": 1.0, "c": FC.LEAST_AGE}
    got = {r.video_id: r.forecast for r in FC.forecast_views(dated, 0.5).collect()}
    assert got["a"] == pytest.approx(100 * (1 - 2.718281828 ** -1.5) / (1 - 2.718281828 ** -0.5)) and got["b"] == 0
    assert {r.forecast for r in FC.forecast_views(dated, 0.0).collect()} == {100.0, 0.0, 5.0}
    assert FC.fit_rate(dated.limit(0)) == 0
