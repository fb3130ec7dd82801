"""Forecast a video's views at its next chart date.

View counters rise fast after publication and then level off: after a time t a video has about
the share 1 - exp(-rate * t) of the views it will ever get. The rate is learnt from earlier months, by
comparing what each of many rates would have forecast there in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

# Shares of the remaining views gained per day, from very slow to within hours.
RATES = [round(0.02 * 1.1 ** step, 5) for step in range(60)]
# Charts are fetched soon after midnight; younger videos count as half an hour old.
LEAST_AGE = 0.02


def daily_views(cleansed: DataFrame) -> DataFrame:
    """video_id, trending_date, views and published: each video's greatest views on a date, in any region."""
    rows = cleansed.where(F.col("views") >= 0).where("trending_date is not null and video_id is not null")
    return rows.groupBy("video_id", "trending_date").agg(F.max("views").alias("views"), F.min("publish_time").alias("published"))


def with_next_date(views: DataFrame) -> DataFrame:
    """Each date of a video that has a next one, with next_date, next_views and the video's age in days.

    The age uses what the video's rows up to the date tell. Without a publication time the video
    counts as published a day before its first chart.
    """
    order = Window.partitionBy("video_id").orderBy("trending_date")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_chart = F.min("trending_date").over(until)
    published = F.coalesce(F.min("published").over(until), F.date_sub(first_chart, 1).cast("timestamp"))
    age = (F.unix_micros(F.col("trending_date").cast("timestamp")) - F.unix_micros(published)) / 86_400e6
    return views.select("video_id", "trending_date", F.lead("trending_date").over(order).alias("next_date"), "views",
                        F.lead("views").over(order).alias("next_views"),
                        F.greatest(age, F.lit(LEAST_AGE)).alias("age")).where("next_date is not null")


def forecast_at(rate: Column | float) -> Column:
    """The views at next_date if counters level off at the given rate; a rate of 0 leaves them unchanged."""
    rate = F.lit(rate) if isinstance(rate, float) else rate
    later = F.col("age") + F.datediff("next_date", "trending_date")
    growth = F.expm1(-rate * later) / F.expm1(-rate * F.col("age"))
    return F.when(rate > 0, F.col("views") * growth).otherwise(F.col("views").cast("double"))


def error_of(forecast: Column) -> Column:
    """How far a forecast is off, as the difference of logarithms."""
    return F.abs(F.log1p(forecast) - F.log1p("next_views"))


def fit_rate(examples: DataFrame) -> float:
    """The rate with the smallest mean error over rows of :func:`with_next_date`; 0 without rows or
    where unchanged views do better."""
    rates = [0.0, *RATES]
    errors = examples.agg(*[F.avg(error_of(forecast_at(rate))).alias(str(at)) for at, rate in enumerate(rates)]).first()
    return min(zip([float("inf") if error is None else error for error in errors], rates))[1]


def save_model(spark: SparkSession, rate: float, cutoff: str, path: str) -> None:
    """Keep a fitted rate, with the date its examples end before, for later scoring."""
    spark.createDataFrame([(rate, cutoff)], "rate double, fitted_before string").write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> float:
    return spark.read.parquet(path).first()["rate"]


def forecast_views(rows: DataFrame, rate: float) -> DataFrame:
    """Rows of :func:`with_next_date` with the forecast of next_views."""
    return rows.select("video_id", "trending_date", "next_date", "views", "next_views", forecast_at(rate).alias("forecast"))
