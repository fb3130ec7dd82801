"""Write modes, schema evolution, backfill and state merges of the batch jobs."""

import datetime as dt
import json

import pytest

from trendlake.operators.cleanse import cleanse_rows
from trendlake.plans import jobs
from trendlake.schemas import RAW_ROW_SCHEMA
from trendlake.sinks import writers as W

T0 = dt.datetime(2024, 1, 1)


def raw(video_id, region, date, views="1", path_suffix="f.csv", when=T0):
    """A made-up raw chart row for the test."""
    row = {c: "" for c in RAW_ROW_SCHEMA.names}
    row.update(video_id=video_id, trending_date=date, views=views, categoryId="10",
               file_path=f"raw/statistics/region={region}/{path_suffix}", file_modified_at=when)
    return tuple(row[c] for c in RAW_ROW_SCHEMA.names)


def test_append_registers_existing_folder_first(spark, tmp_path):
    path = str(tmp_path / "t")
    old = spark.createDataFrame([("US", 1), ("CA", 2)], "region string, n int")
    old.write.partitionBy("region").parquet(path)
    W.write_catalog_table(spark.createDataFrame([("US", 3)], "region string, n int"), "tl_test.append_t", path,
                  mode="append", partition_by=["region"])
    assert sorted(r["n"] for r in spark.table("tl_test.append_t").collect()) == [1, 2, 3]


def test_partition_overwrite_keeps_other_regions(spark, tmp_path):
    path = str(tmp_path / "t")
    W.write_catalog_table(spark.createDataFrame([("US", 1), ("CA", 2)], "region string, n int"), "tl_test.po_t", path,
                  mode="append", partition_by=["region"])
    W.write_catalog_table(spark.createDataFrame([("US", 5)], "region string, n int"), "tl_test.po_t", path,
                  mode="overwrite_partitions", partition_by=["region"])
    assert sorted((r["region"], r["n"]) for r in spark.table("tl_test.po_t").collect()) == [("CA", 2), ("US", 5)]


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, tmp_path):
    path = str(tmp_path / "t")
    W.write_catalog_table(spark.createDataFrame([("US", 1)], "region string, n int"), "tl_test.ev_t", path,
                  mode="append", partition_by=["region"])
    W.write_catalog_table(spark.createDataFrame([("CA", 2, "x")], "region string, n int, extra string"), "tl_test.ev_t",
                  path, mode="append", partition_by=["region"])
    rows = sorted((r["region"], r["n"], r["extra"]) for r in spark.table("tl_test.ev_t").collect())
    assert rows == [("CA", 2, "x"), ("US", 1, None)]
    W.write_catalog_table(spark.createDataFrame([("GB",)], "region string"), "tl_test.ev_t", path,
                          mode="append", partition_by=["region"])
    assert spark.table("tl_test.ev_t").where("region = 'GB'").first()["n"] is None
    with pytest.raises(ValueError):
        W.write_catalog_table(spark.createDataFrame([("CA", "2")], "region string, n string"), "tl_test.ev_t", path,
                      mode="append", partition_by=["region"])


def test_partition_overwrite_of_categories_empties_a_failed_region(spark, tmp_path):
    lake = jobs.Lake(str(tmp_path), database="tl_test_cats")
    good = json.dumps({"items": [{"id": "1", "snippet": {"title": "A"}}]})
    first = spark.createDataFrame(
        [(1, "landing/categories/US_category_details.json", T0, good),
         (2, "landing/categories/CA_category_details.json", T0, good)],
        "doc_id long, path string, landed_at timestamp, body string")
    table = jobs.load_categories_job(spark, first, lake, "overwrite_partitions")
    later = spark.createDataFrame([(3, "landing/categories/US_category_details.json", T0 + dt.timedelta(days=1), "{}")],
                                  "doc_id long, path string, landed_at timestamp, body string")
    jobs.load_categories_job(spark, later, lake, "overwrite_partitions")
    assert sorted(r["region"] for r in spark.table(table).collect()) == ["CA"]


def test_backfill_replaces_only_its_slice(spark, tmp_path):
    lake = jobs.Lake(str(tmp_path), database="tl_test_backfill")
    rows = spark.createDataFrame([raw("a", "US", "2024-01-01"), raw("b", "US", "2024-01-02"),
                                  raw("c", "CA", "2024-01-01")], RAW_ROW_SCHEMA)
    table = jobs.write_cleansed(cleanse_rows(rows), lake)
    fixed = spark.createDataFrame([raw("a", "US", "2024-01-01", views="7"), raw("z", "US", "2024-01-01")],
                                  RAW_ROW_SCHEMA)
    for _ in range(2):
        jobs.backfill_job(spark, fixed, lake, "US", "2024-01-01")
    got = sorted((r["region"], r["video_id"], r["views"]) for r in jobs.read_cleansed(spark, table).collect())
    assert got == [("CA", "c", 1), ("US", "a", 7), ("US", "b", 1), ("US", "z", 1)]


def test_state_merge_is_order_free_and_idempotent(spark, tmp_path):
    files = [
        [raw("a", "US", "2024-01-01", views="5", path_suffix="1.csv")],
        [raw("a", "US", "2024-01-03", views="9", path_suffix="3.csv"), raw("b", "US", "2024-01-03", path_suffix="3.csv")],
        [raw("a", "US", "2024-01-02", views="7", path_suffix="2.csv"), raw("a", "US", "bad", path_suffix="2.csv")],
    ]

    def state(order, root):
        store = jobs.VideoStateStore(spark, str(root))
        for i in order:
            store.merge(cleanse_rows(spark.createDataFrame(files[i], RAW_ROW_SCHEMA)))
        store.merge(cleanse_rows(spark.createDataFrame(files[order[0]], RAW_ROW_SCHEMA)))
        return sorted(tuple(r) for r in store.table().collect())

    one = state([0, 1, 2], tmp_path / "x")
    assert one == state([2, 0, 1], tmp_path / "y")
    assert one == [("US", "a", dt.date(2024, 1, 1), dt.date(2024, 1, 3), 9, 3),
                   ("US", "b", dt.date(2024, 1, 3), dt.date(2024, 1, 3), 1, 1)]
