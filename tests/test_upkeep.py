"""Upkeep keeps all other rows, also when it is interrupted half way. All rows here are made up."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendlake.functions.json import _cut_items
from trendlake.plans import jobs, upkeep
from trendlake.schemas import RAW_ROW_SCHEMA
from trendlake.sinks import writers as W

T0 = dt.datetime(2024, 1, 1)


def rows_of(spark, table):
    return Counter(tuple(row) for row in spark.table(table).collect())


def half_done(monkeypatch, lake, name, part):
    """Interrupt the next replacement after it has emptied a partition."""
    finish = upkeep._replace_from_copy

    def broken(spark, lake, copy, table, keys, parts, files):
        if table != name:
            return finish(spark, lake, copy, table, keys, parts, files)
        jobs._clear_partitions(spark, lake.table(table), keys, [part])
        monkeypatch.setattr(upkeep, "_replace_from_copy", finish)
        raise OSError("made up")

    monkeypatch.setattr(upkeep, "_replace_from_copy", broken)


def test_compaction_keeps_rows_and_merges_files(spark, monkeypatch):
    lake = jobs.scratch_lake(spark, "small-files")
    table = lake.table("analytics")
    for month in range(4):
        rows = [(month * 1000 + i % 900, None if i % 7 else "text\n,\"", region) for i in range(1000) for region in ("US", "N A")]
        rows += [(1, "x", "CA")] * 2 if month == 2 else []
        W.write_catalog_table(spark.createDataFrame(rows, "n long, text string, region string").repartition(3), table,
                              lake.path("analytics"), "append", ["region"])
    before = rows_of(spark, table)
    half_done(monkeypatch, lake, "analytics", ("US",))
    with pytest.raises(OSError):
        upkeep.compact_table(spark, lake, "analytics")
    assert rows_of(spark, table) != before
    upkeep.finish_replacements(spark, lake)
    assert rows_of(spark, table) == before
    got = {row.region: (row.rows, row.files_after) for row in upkeep.compact_table(spark, lake, "analytics").collect()}
    assert got == {"US": (4000, 1), "N A": (4000, 1), "CA": (2, 1)} and rows_of(spark, table) == before


def test_large_partitions_keep_several_files(spark):
    lake = jobs.scratch_lake(spark, "large-files")
    rows = spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit("US").alias("region"))
    W.write_catalog_table(rows.repartition(20), lake.table("analytics"), lake.path("analytics"), "append", ["region"])
    first, again = [upkeep.compact_table(spark, lake, "analytics", target=600_000).collect() for _ in range(2)]
    assert first[0].files_before == 20 and 1 < first[0].files_after < 8 and first[0].rows == 40_000
    assert (again[0].files_before, again[0].files_after) == (first[0].files_after,) * 2


@pytest.fixture
def lake(spark):
    def raw(video, removed, region="US", date="2024-01-01"):
        row = dict.fromkeys(RAW_ROW_SCHEMA.names, "")
        row.update(video_id=video, trending_date=date, categoryId="10", video_error_or_removed=removed,
                   file_path=f"raw/region={region}/x.csv", file_modified_at=T0)
        return tuple(row[name] for name in RAW_ROW_SCHEMA.names)

    found = jobs.scratch_lake(spark, "purge")
    body = '{"b": 1e3, "items" : [ {"id":"gone", "n": 1.50}, {"z": 1e3, "id": "kept"},{"id": 5}, {"id": "gone"} ], "a": [1]}'
    pages = [(1, "p/region=US/1.json", T0, T0, body), (2, "p/2.json", T0, T0, body.replace("gone", "other")), (3, "p/3.json", T0, T0, "{")]
    rows = [raw("gone", "True"), raw("gone", "false", "CA"), raw("gone", "false", date="2024-01-02"), raw("kept", "false"),
            raw("kept", "false"), raw("Gone", "false", "CA")]
    rows = spark.createDataFrame(rows, RAW_ROW_SCHEMA)
    pages = spark.createDataFrame(pages, "page_id long, path string, fetched_at timestamp, landed_at timestamp, body string")
    upkeep.store_landed(spark, found, pages, rows)
    titles = json.dumps({"items": [{"id": "10", "snippet": {"title": "Music"}}]})
    docs = spark.createDataFrame([(at, f"c/{region}_category_details.json", T0, titles) for at, region in enumerate(("US", "CA"))],
                                 "doc_id long, path string, landed_at timestamp, body string")
    jobs.publish_job(spark, jobs.write_cleansed(jobs.CL.cleanse_rows(rows), found), jobs.load_categories_job(spark, docs, found), found)
    return found


@pytest.mark.parametrize("interrupted", [None, ("raw_rows", ("2024-01-01",)), ("analytics", ("US",)), ("landed_pages", ("2024-01-01",))])
def test_removed_videos_are_erased_everywhere(spark, lake, monkeypatch, interrupted):
    if interrupted:
        half_done(monkeypatch, lake, *interrupted)
        with pytest.raises(OSError):
            upkeep.purge_removed_videos(spark, lake)
    counts = {row.layer: (row.erased, row.kept) for row in upkeep.purge_removed_videos(spark, lake).collect()}
    if not interrupted:
        assert counts == {"landed_items": (2, 6), "raw_rows": (3, 3), "published_rows": (3, 3)}
    again = upkeep.purge_removed_videos(spark, lake).collect()
    assert {row.layer: (row.erased, row.kept) for row in again} == {"landed_items": (0, 6), "raw_rows": (0, 3), "published_rows": (0, 3)}
    for name in ("raw_rows", "quarantined_rows", "cleansed_videos", "analytics"):
        assert sorted(row.video_id for row in spark.table(lake.table(name)).collect()) == ["Gone", "kept", "kept"]
    bodies = {row.page_id: row.body for row in spark.table(lake.table("landed_pages")).collect()}
    assert bodies[1] == '{"b": 1e3, "items" : [{"z": 1e3, "id": "kept"},{"id": 5}], "a": [1]}' and bodies[3] == "{"
    assert bodies[2].count("other") == 2
    # A raw file that lands again brings nothing back.
    assert {row.video_id for row in jobs.purged_videos(spark, lake).collect()} == {"gone"}


def test_pages_are_parsed_once(spark, lake, monkeypatch):
    def parses(df):
        return "parse_json" in df._jdf.queryExecution().optimizedPlan().toString().lower().replace("parsejson", "parse_json")

    replace, rewritten = upkeep.replace_partitions, {}

    def noting(spark, lake, name, keys, rows, *rest):
        rewritten[name] = parses(rows)
        replace(spark, lake, name, keys, rows, *rest)

    monkeypatch.setattr(upkeep, "replace_partitions", noting)
    upkeep.purge_removed_videos(spark, lake)
    assert parses(upkeep.P.parse_pages(spark.table(lake.table("landed_pages")))) and rewritten["landed_pages"] is False


def test_items_are_cut_as_written():
    assert _cut_items('{}', ["a"]) == '{}' and _cut_items(' {"items":[]} ', ["a"]) == ' {"items":[]} '
    assert _cut_items('{"items":[{"id":"a"}],"items": [ {"id":"a"} , {"id":"b\\u00e9"}]}', ["a"]) == '{"items":[],"items": [{"id":"b\\u00e9"}]}'
    assert _cut_items('{"x":{"items":[{"id":"a"}]},"items":"a"}', ["a"]) == '{"x":{"items":[{"id":"a"}]},"items":"a"}'
