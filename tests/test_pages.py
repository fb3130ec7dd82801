"""Chart page parsing, item checks and projection on hand-built landed pages."""

import datetime as dt
import json

from trendlake.operators import pages as P
from trendlake.sources.tables import chart_pages

# A made-up chart response: one full item, one nearly empty, one with odd values.
PAGE = {"items": [
    {"id": "v1",
     "snippet": {"title": 'Say "hi", world', "channelTitle": "Alpha", "categoryId": "10",
                 "publishedAt": "2024-09-21T16:00:07Z", "tags": ["pop", "live"],
                 "description": "one\ntwo", "thumbnails": {"default": {"url": "t/1.jpg"}}},
     "statistics": {"viewCount": "3000000000", "likeCount": "70", "commentCount": "5"}},
    {"id": "v2", "snippet": {"thumbnails": {"default": {"url": "t/2.jpg"}}}, "statistics": {}},
    {"id": "v3",
     "snippet": {"title": " dir\\", "channelTitle": "Béta", "categoryId": "99", "tags": [],
                 "description": "a\r\nb", "commentsDisabled": False, "ratingsDisabled": None,
                 "thumbnails": {"default": {"url": "t/3.jpg"}}},
     "statistics": {"viewCount": "9", "dislikeCount": "2"}},
    {"snippet": {}, "statistics": {}},
    {"id": 7, "snippet": None, "statistics": {}},
    {"id": "v6", "snippet": {"title": 5, "thumbnails": {"default": {"url": None}}}, "statistics": {}},
]}

FETCHED = dt.datetime(2024, 9, 22, 23, 59, 0)


def pages_df(spark, bodies):
    rows = [(i + 1, f"landing/videos/region=US/snapshot_date=2024-09-22/run=r{i}/page-1.json",
             FETCHED, FETCHED + dt.timedelta(minutes=1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, path string, fetched_at timestamp, landed_at timestamp, body string")


def test_projection_matches_raw_csv_layout(spark):
    df = P.project_video_fields(pages_df(spark, [json.dumps(PAGE)]))
    rows = {r["video_id"]: r.asDict() for r in df.collect()}
    assert set(rows) == {"v1", "v2", "v3"}
    assert rows["v1"]["title"] == "Say hi, world" and rows["v1"]["description"] == "onetwo"
    assert rows["v1"]["tags"] == "pop|live" and rows["v1"]["dislikes"] == "0"
    assert rows["v1"]["trending_date"] == "2024-09-22"
    assert rows["v2"]["tags"] == "[none]" and rows["v2"]["views"] == "0" and rows["v2"]["title"] == ""
    assert rows["v3"]["tags"] == "" and rows["v3"]["description"] == "a\rb" and rows["v3"]["title"] == " dir\\"
    assert (rows["v3"]["comments_disabled"], rows["v3"]["ratings_disabled"]) == ("true", "true")
    assert (rows["v1"]["comments_disabled"], rows["v1"]["video_error_or_removed"]) == ("false", "false")


def test_required_fields_and_unnest(spark):
    df = pages_df(spark, [json.dumps(PAGE)])
    checks = {r["position"]: (r["valid"], r["reason"]) for r in P.check_required_fields(df).collect()}
    assert checks == {0: (True, None), 1: (True, None), 2: (True, None), 3: (False, "id"),
                      4: (False, "id"), 5: (False, "thumbnail")}
    items = {r["position"]: r for r in P.unnest_video_items(df).collect()}
    assert items[4]["video_id"] is None and items[4]["has_snippet"] is False
    assert items[0]["n_items"] == 6


def test_flags_need_a_snippet_object(spark):
    flags = P.status_flags(pages_df(spark, [json.dumps(PAGE)])).collect()
    assert sorted(r["position"] for r in flags) == [0, 1, 2, 3, 5]
    by_pos = {r["position"]: r for r in flags}
    assert by_pos[2]["comments_disabled"] and by_pos[2]["ratings_disabled"]
    assert not by_pos[0]["comments_disabled"]


def test_bad_pages_give_no_items(spark):
    bodies = ['{"error": {"code": 403}}', '{"items": []}', '{"items": [{"id": "a"', "not json", "[1, 2]",
              '{"items": "x"}']
    df = pages_df(spark, bodies)
    assert P.unnest_video_items(df).count() == 0
    reasons = sorted(r["reason"] for r in P.rejected_pages(df).collect())
    assert reasons == ["error_document", "invalid_json", "invalid_json", "invalid_json", "no_items"]


def test_top_n_is_by_position_not_views(spark):
    items = [{"id": f"v{i}", "statistics": {"viewCount": str(i)}} for i in range(55)]
    df = pages_df(spark, [json.dumps({"items": items})])
    top = P.chart_top_n(df, 50).collect()
    assert len(top) == 50 and max(r["rank"] for r in top) == 50
    assert "v54" not in {r["video_id"] for r in top}


def test_ingest_keeps_latest_landing_and_first_fifty(spark):
    items = [{"id": f"v{i}", "snippet": {"thumbnails": {"default": {"url": "u"}}}, "statistics": {}} for i in range(51)]
    items[3] = {"id": "bad"}
    older = {"items": [{"id": "old", "snippet": {"thumbnails": {"default": {"url": "u"}}}, "statistics": {}}]}
    rows = [(1, "landing/videos/region=CA/x/page-1.json", FETCHED, FETCHED, json.dumps(older)),
            (2, "landing/videos/region=CA/x/page-1.json", FETCHED, FETCHED + dt.timedelta(hours=1),
             json.dumps({"items": items}))]
    df = spark.createDataFrame(rows, "page_id long, path string, fetched_at timestamp, landed_at timestamp, body string")
    out = P.ingest_rows(df).collect()
    assert {r["page_id"] for r in out} == {2}
    assert len(out) == 49 and max(r["position"] for r in out) == 49
    assert all(r["region"] == "CA" for r in out)
    first = P.ingest_rows(df, dedupe_paths="first").collect()
    assert [r["video_id"] for r in first] == ["old"]


def test_late_arrivals_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    spans = [(0, 5), (1, 2), (2, 3), (3, 30), (4, 4.5), (10, 11), (5, 40), (6, 7)]
    rows = [(i, f"landing/videos/region=US/p{i}", base + dt.timedelta(hours=f), base + dt.timedelta(hours=landed), "{}")
            for i, (f, landed) in enumerate(spans)]
    df = spark.createDataFrame(rows, "page_id long, path string, fetched_at timestamp, landed_at timestamp, body string")
    got = {r["page_id"]: r["newer_before"] for r in P.late_arrivals(df, 3600).collect()}
    expected = {}
    for i, (f, landed) in enumerate(spans):
        if landed - f > 1:
            expected[i] = sum(1 for (f2, l2) in spans if f2 > f and l2 < landed)
    assert got == expected


def test_late_arrivals_in_a_burst(spark):
    # A made-up outage: pages fetched over a day land together, among prompt, tied and inverted ones.
    import random
    draw = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    minutes = [(draw.randrange(1440), 1500 + draw.randrange(5)) for _ in range(150)]
    minutes += [(m, m + draw.randrange(-90, 120)) for m in (draw.randrange(3000) for _ in range(150))]
    rows = [(i, f"landing/videos/region=US/p{i}", base + dt.timedelta(minutes=f), base + dt.timedelta(minutes=landed))
            for i, (f, landed) in enumerate(minutes)]
    df = spark.createDataFrame(rows, "page_id long, path string, fetched_at timestamp, landed_at timestamp")
    got = {r["page_id"]: r["newer_before"] for r in P.late_arrivals(df, 3600).collect()}
    assert got == {i: sum(f2 > f and l2 < landed for f2, l2 in minutes)
                   for i, (f, landed) in enumerate(minutes) if landed - f > 60}


def test_quality_report_classifies_pages(spark):
    bodies = ['{"error": {"code": 403}}', '{"items": []}', '{"kind": "x"}', '{"items": "x"}', "cut {",
              json.dumps({"items": [{"id": str(i)} for i in range(52)]})]
    report = P.page_quality_report(pages_df(spark, bodies)).collect()
    assert len(report) == 1
    r = report[0]
    assert (r["pages"], r["invalid_json"], r["error_pages"], r["empty_pages"]) == (6, 1, 1, 2)
    assert (r["items"], r["over_limit"], r["missing_required"], r["relanded"]) == (52, 2, 52, 0)


def test_position_volatility_brute_force(spark):
    import statistics
    day = [dt.datetime(2024, 3, d, 12) for d in range(1, 6)]

    def page(ids):
        return json.dumps({"items": [{"id": i} for i in ids]})

    # Made-up landings: a repeated id, a non-string id, and a later invalid or empty page
    # on a day that must not replace that day's chart; day 5 has no valid chart at all.
    landed = [("US", day[0], page(["a", "b", "c"])), ("US", day[1], page(["b", "a", "a", None])),
              ("US", day[1] + dt.timedelta(hours=1), '{"error": 1}'),
              ("US", day[2], json.dumps({"items": [{"id": 7}, {"id": "c"}]})),
              ("US", day[2] + dt.timedelta(hours=2), '{"items": []}'),
              ("US", day[3], page(["a", "c", "b"])), ("US", day[4], "not json"),
              ("CA", day[0], page(["a"]))]
    rows = [(n, f"landing/videos/region={r}/page-1.json", t, t, b) for n, (r, t, b) in enumerate(landed)]
    df = spark.createDataFrame(rows, "page_id long, path string, fetched_at timestamp, landed_at timestamp, body string")
    charts = {("US", 1): ["a", "b", "c"], ("US", 2): ["b", "a"], ("US", 3): [None, "c"],
              ("US", 4): ["a", "c", "b"], ("CA", 1): ["a"]}
    days = {r: sorted(d for (rr, d) in charts if rr == r) for r in ("US", "CA")}
    expected = {}
    for region in days:
        for vid in {v for (r, _), ids in charts.items() if r == region for v in ids if v}:
            ranks, moves = [], []
            for i, d in enumerate(days[region]):
                ids = charts[(region, d)]
                if vid not in ids:
                    continue
                rank = ids.index(vid) + 1
                ranks.append(rank)
                prev = charts[(region, days[region][i - 1])] if i else []
                if vid in prev:
                    moves.append(abs(prev.index(vid) + 1 - rank))
            expected[(region, vid)] = (len(ranks), min(ranks), max(ranks), sum(ranks) / len(ranks),
                                       statistics.pstdev(ranks), len(moves),
                                       sum(moves) / len(moves) if moves else None)
    got = {(r["region"], r["video_id"]): (r["days_on_chart"], r["best_rank"], r["worst_rank"], r["mean_rank"],
                                          r["rank_stddev"], r["moves"], r["mean_abs_movement"])
           for r in P.chart_position_volatility(df).collect()}
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        assert got[key][:3] == want[:3] and got[key][5] == want[5], key
        assert abs(got[key][3] - want[3]) < 1e-12 and abs(got[key][4] - want[4]) < 1e-12, key
        assert (got[key][6] is None) == (want[6] is None), key
        if want[6] is not None:
            assert abs(got[key][6] - want[6]) < 1e-12, key


def test_counter_regressions_treat_oversized_counters_as_observations(spark):
    # Made-up counters: v1 drops after an observation too large for 64 bits, v2 drops
    # plainly, v3 carries a non-integer counter that is no observation at all.
    def page(stats):
        return json.dumps({"items": [{"id": v, "statistics": {"viewCount": c}} for v, c in stats]})

    bodies = [page([("v1", "100"), ("v2", "100"), ("v3", "100")]),
              page([("v1", "99999999999999999999"), ("v2", "70"), ("v3", "1e3")]),
              page([("v1", "50"), ("v2", "90"), ("v3", "40")])]
    rows = [(i + 1, "landing/videos/region=US/page-1.json", FETCHED + dt.timedelta(hours=i),
             FETCHED + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "page_id long, path string, fetched_at timestamp, landed_at timestamp, body string")
    got = sorted((r["video_id"], r["page_id"], r["prev_views"], r["views"]) for r in P.counter_regressions(df).collect())
    assert got == [("v2", 2, 100, 70), ("v3", 3, 100, 40)]


def test_repeated_keys_take_the_last_value(spark):
    # A made-up response whose item repeats its id key and whose envelope repeats items.
    body = '{"items": [{"id": "old"}], "items": [{"id": "a", "id": "b"}, {"id": "c"}]}'
    got = [(r["position"], r["video_id"]) for r in P.unnest_video_items(pages_df(spark, [body])).collect()]
    assert sorted(got) == [(0, "b"), (1, "c")]


def test_repeated_keys_in_a_session_with_default_settings(spark, tmp_path):
    # The same made-up response, read as a landing table by a session that rejects repeated keys.
    body = '{"items": [{"id": "a", "id": "b"}]}'
    pages_df(spark, [body]).write.parquet(str(tmp_path / "chart_pages.parquet"))
    plain = spark.newSession()
    plain.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    items = P.unnest_video_items(chart_pages(plain, str(tmp_path))).collect()
    assert [r["video_id"] for r in items] == ["b"]


def test_a_chart_without_usable_ids_still_counts(spark):
    # Made-up charts of three days; the second names no video.
    days = [dt.datetime(2024, 3, d, 12) for d in (1, 2, 3)]
    rows = [(n, "landing/videos/region=US/page-1.json", day, day, json.dumps({"items": [{"id": video}]}))
            for n, (day, video) in enumerate(zip(days, ["a", 7, "a"]))]
    df = spark.createDataFrame(rows, "page_id long, path string, fetched_at timestamp, landed_at timestamp, body string")
    churn = {r["chart_date"].day: (r["size"], r["entered"], r["retained"], r["exited"], r["jaccard"])
             for r in P.chart_entries_and_exits(df).collect()}
    assert churn == {1: (1, 1, 0, 0, None), 2: (0, 0, 0, 1, 0.0), 3: (1, 1, 0, 0, 0.0)}
    moves = {r["chart_date"].day: (r["prev_date"] and r["prev_date"].day, r["prev_rank"])
             for r in P.rank_movement(df).collect()}
    assert moves == {1: (None, None), 3: (2, None)}


def test_text_after_the_document_makes_the_page_invalid(spark):
    # Made-up bodies: two responses written back to back, stray text after one, a page
    # that closes an array of its own, and a whole response padded with white space.
    one = json.dumps({"items": [{"id": "a"}]})
    bodies = [one + json.dumps({"items": [{"id": "b"}]}), one + " x", one + ",0]", "\n " + one + " \n"]
    got = [(r["page_id"], r["video_id"]) for r in P.unnest_video_items(pages_df(spark, bodies)).collect()]
    assert got == [(4, "a")]
