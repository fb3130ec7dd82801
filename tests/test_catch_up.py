"""A lake brought up to date in steps equals one built at once, also after failures."""

import json
import os

import pytest
from pyspark.sql import functions as F

from trendlake.__main__ import main
from trendlake.plans import catch_up, jobs

TABLES = ["cleansed_videos", "categories", "analytics"]


def rows(spark, lake, table):
    names = [name for name in spark.table(lake.table(table)).columns if name != catch_up.RUN]
    return sorted(map(str, spark.table(lake.table(table)).select(*sorted(names)).collect()))


def test_monthly_runs_equal_a_full_refresh(spark, monkeypatch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lake, full = jobs.scratch_lake(spark, "steps"), jobs.scratch_lake(spark, "full")
    # The third run fails while it publishes, and is repeated.
    publish, calls = catch_up._publish, []

    def failing(*args):
        calls.append(args[2])
        publish(*args)
        if len(calls) == 3:
            raise OSError("made up")

    monkeypatch.setattr(catch_up, "_publish", failing)
    with pytest.raises(OSError):
        catch_up.catch_up_by_month(spark, tables, lake)
    catch_up.catch_up_by_month(spark, tables, lake)
    assert calls[2] == calls[3] and len(set(calls)) == len(calls) - 1
    jobs.daily_refresh_job(spark, tables, full)
    assert all(rows(spark, lake, table) == rows(spark, full, table) for table in TABLES)
    effects = catch_up.run_effects(spark, lake).collect()
    catch_up.catch_up_by_month(spark, tables, lake)
    assert sorted(effects) == sorted(catch_up.run_effects(spark, lake).collect())
    last = max(row.run for row in effects)
    assert sum(row.added_rows for row in effects) == sum(row.published_rows for row in effects if row.run == last)


def test_every_run_reads_its_own_month_only(spark, monkeypatch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    read = []
    monkeypatch.setattr(catch_up, "catch_up", lambda spark, lake, run, *arrivals: read.append(
        (run, [df.count() for df in arrivals], {row[0] for df in arrivals for row in df.select(F.input_file_name()).distinct().collect()})))
    catch_up.catch_up_by_month(spark, tables, jobs.scratch_lake(spark, "months"))
    files = [file for _, _, files in read for file in files]
    assert len(read) > 1 and len(files) == len(set(files)) and all(f"_month={run}/" in file for run, _, files in read for file in files)
    names = ["chart_pages", "trending_rows", "category_docs"]
    assert [sum(n) for n in zip(*(counts for _, counts, _ in read))] == [spark.read.parquet(f"{tables}/{name}.parquet").count() for name in names]


def response(*videos):
    return json.dumps({"items": [{"id": v, "snippet": {"categoryId": "10", "thumbnails": {"default": {"url": "u"}}},
                                  "statistics": {"viewCount": "1"}} for v in videos]})


def test_command_takes_in_new_files_only(spark, tmp_path, capsys):
    # A made-up landing area: the chart of one day lands again with other videos, and a category is renamed.
    page = tmp_path / "landing/videos/region=US/snapshot_date=2024-01-02/page-1.json"
    other = tmp_path / "landing/videos/region=CA/snapshot_date=2024-01-02/page-1.json"
    cats = tmp_path / "landing/categories/US_category_details.json"
    for path in (page, other, cats, tmp_path / "landing/raw/x"):
        path.parent.mkdir(parents=True, exist_ok=True)
    command = ["catch-up", "--landing", str(tmp_path / "landing"), "--lake", str(tmp_path / "lake"), "--database", "tl_caught_up"]
    lake = jobs.Lake(str(tmp_path / "lake"), "tl_caught_up")

    def titles():
        return sorted((row.region, row.video_id, row.category_title) for row in spark.table(lake.table("analytics")).collect())

    def category(title):
        return json.dumps({"items": [{"id": "10", "snippet": {"title": title, "assignable": True}}]})

    for path, text in ((page, response("a", "b")), (other, response("c")), (cats, category("Music"))):
        path.write_text(text)
        os.utime(path, (1_700_000_000, 1_700_000_000))
    main(command)
    assert titles() == [("US", "a", "Music"), ("US", "b", "Music")]
    main(command)
    assert "nothing new" in capsys.readouterr().out and len(catch_up.completed_runs(spark, lake)) == 1
    page.write_text(response("b", "d"))
    cats.write_text(category("Sound"))
    (cats.parent / "CA_category_details.json").write_text(category("Songs"))
    main(command)
    assert titles() == [("CA", "c", "Songs"), ("US", "b", "Sound"), ("US", "d", "Sound")]
    page.write_text('{"error": {}}')
    main(command)
    assert titles() == [("CA", "c", "Songs")]
