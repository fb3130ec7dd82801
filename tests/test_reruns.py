"""Jobs that run again replace what they wrote, also where their input has shrunk."""

import os

import pytest
from pyspark.sql import functions as F

from trendlake.plans import inputs, jobs
from trendlake.plans.jobs import VideoStateStore
from trendlake.session import run_dir


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def counted(df):
    return df.count(), df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()[0]


def test_refresh_twice_and_without_a_region(spark, tables):
    lake = jobs.scratch_lake(spark, "rerun")
    pages, docs = inputs.pages(spark, tables).limit(0), inputs.category_docs(spark, tables)
    raw = inputs.raw_rows(spark, tables).where("file_path rlike 'region=(BR|SE)'")
    names = ["categories", "analytics"]
    results = []
    for _ in range(2):
        jobs.refresh(spark, pages, raw, docs, lake)
        results.append([counted(spark.table(lake.table(name))) for name in names])
    assert results[0] == results[1]
    jobs.refresh(spark, pages, raw.where("not file_path like '%region=SE%'"), docs, lake)
    assert [row[0] for row in spark.table(lake.table("analytics")).select("region").distinct().collect()] == ["BR"]


def test_first_write_without_rows(spark):
    lake = jobs.scratch_lake(spark, "empty")
    rows = spark.createDataFrame([], "a long, region string")
    jobs.W.write_catalog_table(rows, lake.table("t"), lake.path("t"), "overwrite_partitions", ["region"])
    assert spark.table(lake.table("t")).columns == ["a", "region"]


def test_backfill_of_an_emptied_day(spark, tables):
    lake = jobs.scratch_lake(spark, "emptied")
    raw = inputs.raw_rows(spark, tables).where("file_path like '%region=BR%'")
    table = jobs.write_cleansed(jobs.CL.cleanse_rows(raw), lake)
    day = spark.table(table).agg(F.max("trending_date")).first()[0].isoformat()
    before = counted(spark.table(table))
    for _ in range(2):
        assert jobs.backfill_job(spark, raw, lake, "BR", day).count() > 0
        assert counted(spark.table(table)) == before
    assert jobs.backfill_job(spark, raw.limit(0), lake, "BR", day).count() == 0
    assert 0 < spark.table(table).count() < before[0]


def test_state_survives_a_failed_merge(spark, tables, monkeypatch):
    store = VideoStateStore(spark, run_dir(spark, "state"))
    rows = inputs.cleansed(spark, tables)
    files = [row[0] for row in rows.select("file_path").distinct().orderBy("file_path").limit(3).collect()]
    batches = [rows.where(F.col("file_path") == name) for name in files]
    store.merge(batches[0])
    with monkeypatch.context() as broken:
        broken.setattr(store, "_write_state", lambda *_: (_ for _ in ()).throw(OSError("made up")))
        with pytest.raises(OSError):
            store.merge(batches[1])
    store.merge(batches[2])
    store.merge(batches[1])
    once = VideoStateStore(spark, run_dir(spark, "state"))
    once.merge(rows.where(F.col("file_path").isin(files)))
    assert counted(store.table()) == counted(once.table())
