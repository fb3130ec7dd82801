"""Category flattening, the per-region dimension, joins and title history."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators import categories as C
from trendlake.operators import enrich as E
from trendlake.operators.cleanse import cleanse_rows
from trendlake.schemas import RAW_ROW_SCHEMA

# A made-up category list in the public API's shape.
DOC = {"kind": "categoryList", "etag": "e0", "items": [
    {"kind": "category", "etag": "e1", "id": "10", "snippet": {"title": "Music", "assignable": True, "channelId": "c0"}},
    {"kind": "category", "etag": "e2", "id": "20", "snippet": {"title": "Gaming", "assignable": False, "channelId": "c0"}},
]}
T0 = dt.datetime(2024, 1, 1)


def docs_df(spark, docs):
    rows = [(i + 1, f"landing/categories/{cc}_category_details.json", T0 + dt.timedelta(days=i), body)
            for i, (cc, body) in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id long, path string, landed_at timestamp, body string")


def test_flatten(spark):
    docs = docs_df(spark, [("CA", json.dumps(DOC)), ("US", json.dumps(DOC)), ("GB", "{}"), ("FR", '{"items": [')])
    rows = C.flatten_categories(docs).collect()
    assert len(rows) == 4
    assert rows[0].asDict().keys() >= {"snippet_title", "snippet_assignable", "snippet_channel_id", "categoryid"}
    assert {r["region"] for r in rows} == {"CA", "US"}
    assert sorted(r["doc_id"] for r in C.invalid_category_documents(docs).collect()) == [4]


def test_non_numeric_id_keeps_text(spark):
    doc = {"items": [{"id": "x1", "snippet": {"title": "Odd"}}, {"id": 15, "snippet": {"title": "Num"}}]}
    rows = C.flatten_categories(docs_df(spark, [("US", json.dumps(doc))])).collect()
    assert [(r["id"], r["categoryid"]) for r in rows] == [("x1", None), ("15", 15)]


def test_name_collision_raises():
    schema = T.StructType([T.StructField("channelId", T.StringType()), T.StructField("channel_id", T.StringType())])
    with pytest.raises(ValueError):
        C.flatten_variant("item", schema)


def raw_video(video_id, region, category, date="2024-09-22"):
    row = {c: "" for c in RAW_ROW_SCHEMA.names}
    row.update(video_id=video_id, categoryId=category, trending_date=date, views="1", likes="0", dislikes="0",
               comment_count="0", comments_disabled="false", ratings_disabled="false", video_error_or_removed="false",
               publish_time="2024-09-01T00:00:00Z", file_path=f"raw/statistics/region={region}/f.csv",
               file_modified_at=T0)
    return tuple(row[c] for c in RAW_ROW_SCHEMA.names)


def test_literal_join_multiplies_and_enrich_does_not(spark):
    docs = docs_df(spark, [("CA", json.dumps(DOC)), ("US", json.dumps(DOC))])
    cats = C.flatten_categories(docs)
    videos = cleanse_rows(spark.createDataFrame(
        [raw_video("v1", "US", "10"), raw_video("v2", "US", ""), raw_video("v3", "US", "99")], RAW_ROW_SCHEMA))
    assert [r["video_id"] for r in E.join_categories(videos, cats).collect()] == ["v1", "v1"]
    assert [r["video_id"] for r in E.enrich_videos(videos, cats).collect()] == ["v1"]
    left = E.enrich_videos(videos, cats, how="left").collect()
    assert len(left) == 3 and sum(r["category_title"] is None for r in left) == 2


def test_dimension_prefers_latest_document(spark):
    newer = {"items": [{"id": "10", "snippet": {"title": "Musik"}}]}
    docs = docs_df(spark, [("US", json.dumps(DOC)), ("US", json.dumps(newer))])
    dim = {(r["region"], r["categoryid"]): r["category_title"]
           for r in C.category_dimension(C.flatten_categories(docs)).collect()}
    assert dim == {("US", 10): "Musik", ("US", 20): "Gaming"}


def test_history_versions(spark):
    v = [{"items": [{"id": "1", "snippet": {"title": "A"}}, {"id": "2", "snippet": {"title": "B"}}]},
         {"items": [{"id": "1", "snippet": {"title": "A"}}]},
         "{}",
         {"items": [{"id": "1", "snippet": {"title": "A2"}}, {"id": "2", "snippet": {"title": "B"}}]}]
    docs = docs_df(spark, [("US", d if isinstance(d, str) else json.dumps(d)) for d in v])
    hist = sorted((r["categoryid"], r["title"], r["valid_from"].day, r["valid_to"].day if r["valid_to"] else None,
                   r["is_current"]) for r in C.category_history(C.flatten_categories(docs)).collect())
    assert hist == [(1, "A", 1, 4, False), (1, "A2", 4, None, True), (2, "B", 1, 2, False), (2, "B", 4, None, True)]


def test_history_merged_in_batches_equals_rebuild(spark, tmp_path):
    from trendlake.plans import jobs

    v = [{"items": [{"id": "1", "snippet": {"title": "A"}}, {"id": "2", "snippet": {"title": "B"}}]},
         {"items": [{"id": "1", "snippet": {"title": "A"}}]},
         {"items": [{"id": "1", "snippet": {"title": "A2"}}, {"id": "2", "snippet": {"title": "B"}}]},
         {"items": [{"id": "1", "snippet": {"title": "A2"}}, {"id": "3", "snippet": {"title": "C"}}]}]
    docs = docs_df(spark, [("US", json.dumps(d)) for d in v] + [("CA", json.dumps(v[0]))])
    cats = C.flatten_categories(docs)
    store = jobs.CategoryHistoryStore(spark, jobs.Lake(str(tmp_path), database="tl_hist"))
    for days in ((1,), (2, 3), (4, 5)):
        store.merge(cats.where(F.dayofmonth("landed_at").isin(*days)))
    merged = sorted(tuple(r) for r in store.read().collect())
    rebuilt = sorted(tuple(r) for r in C.category_history(cats).collect())
    assert merged == rebuilt
    early = C.flatten_categories(spark.createDataFrame(
        [(99, "landing/categories/US_category_details.json", dt.datetime(2023, 12, 1), json.dumps(v[0]))],
        "doc_id long, path string, landed_at timestamp, body string"))
    with pytest.raises(ValueError):
        store.merge(early)
    store.merge(early, cats.unionByName(early))
    assert sorted(tuple(r) for r in store.read().collect()) == sorted(
        tuple(r) for r in C.category_history(cats.unionByName(early)).collect())


def test_enrich_never_adds_rows(spark):
    from hypothesis import given, settings, strategies as st

    ids = st.sampled_from(["1", "2", "3", "x", ""])
    titles = st.one_of(st.none(), st.sampled_from(["A", "B", "a"]))

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["US", "CA"]), ids, titles), min_size=1, max_size=8),
           st.lists(st.tuples(st.sampled_from(["US", "CA", "GB"]), ids), min_size=1, max_size=8))
    def check(cat_rows, video_rows):
        docs = docs_df(spark, [(cc, json.dumps({"items": [{"id": i, "snippet": {"title": t}}]}))
                               for cc, i, t in cat_rows])
        videos = cleanse_rows(spark.createDataFrame(
            [raw_video(f"v{n}", cc, cat) for n, (cc, cat) in enumerate(video_rows)], RAW_ROW_SCHEMA))
        left = E.enrich_videos(videos, C.flatten_categories(docs), how="left").collect()
        assert sorted(r["video_id"] for r in left) == sorted(f"v{n}" for n in range(len(video_rows)))

    check()


def test_title_drift_compares_consecutive_documents(spark):
    def listing(**titles):
        return json.dumps({"items": [{"id": key[1:], "snippet": {"title": title}} for key, title in titles.items()]})

    docs = docs_df(spark, [("US", listing(c10="Music", c20="Games")), ("US", "{}"), ("CA", listing(c10="Musik")),
                           ("US", listing(c10="music")), ("US", listing(c10="music", c20="Play"))])
    rows = C.category_title_drift(C.flatten_categories(docs)).collect()
    assert [tuple(r) for r in rows] == [
        ("US", 10, 4, T0 + dt.timedelta(days=3), T0, "Music", "music")]
