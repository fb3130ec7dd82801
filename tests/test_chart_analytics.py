"""Chart analytics against values worked out by hand: ties, moved videos, missing dates, repeated rows."""

import datetime as dt

import pytest

from trendlake.operators import videos as V

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
COLUMNS = ("region string, video_id string, trending_date date, categoryid long, category_title string, "
           "channelTitle string, views long, likes long, comment_count long, file_modified_at timestamp")
FILE_TIME = dt.datetime(2024, 3, 4)


@pytest.fixture
def charted(spark):
    rows = [
        ("US", "v1", D1, 10, "Music", "A", 100, 10, 1),
        ("US", "v1", D2, 10, "Music", "A", 150, 12, None),
        ("US", "v1", D2, 10, "Music", "A", 150, 12, None),
        ("US", "v2", D1, 20, "Gaming", "B", 150, None, None),
        ("US", "v3", None, 20, "Gaming", "a", None, None, None),
        ("US", "v4", D1, 30, "News", "C", 500, None, None),
        ("US", "v4", D2, 20, "Gaming", "C", None, None, None),
    ]
    return spark.createDataFrame([(*row, FILE_TIME) for row in rows], COLUMNS)


def test_popular_categories(charted):
    # Both leaders have 150 views; v4 counts for the category of its latest row only.
    assert [tuple(r) for r in V.popular_categories(charted).orderBy("rank").collect()] == [
        ("US", 1, 10, "Music", 3, 1, 150), ("US", 2, 20, "Gaming", 3, 3, 150), ("US", 3, 30, "News", 1, 1, 0)]


def test_top_creators(charted):
    # C and a both have no views: capitals come first.
    assert [tuple(r) for r in V.top_creators(charted).orderBy("rank").collect()] == [
        ("US", 1, "A", 3, 1, 150), ("US", 2, "B", 1, 1, 150), ("US", 3, "C", 2, 1, 0)]


def test_regional_trends(charted):
    assert [tuple(r) for r in V.regional_trends(charted).orderBy("trending_date").select(
        "region", "trending_date", "videos", "rows", "total_views", "total_likes", "total_comments", "views_change").collect()] == [
        ("US", D1, 3, 3, 750, 10, 1, None), ("US", D2, 2, 3, 300, 24, 0, -450)]


def test_regional_lag_matrix(spark):
    seen = [("US", "v1", 1), ("US", "v1", 9), ("CA", "v1", 3), ("US", "v2", 4), ("CA", "v2", 1), ("CA", "v2", 1),
            ("GB", "v3", 1), (None, "v1", 1), ("GB", "v2", None)]
    rows = [(region, video, day and dt.date(2024, 3, day)) for region, video, day in seen]
    found = V.regional_lag_matrix(spark.createDataFrame(rows, "region string, video_id string, trending_date date"))
    assert sorted(tuple(r) for r in found.collect()) == [("CA", "US", 2, 0.5), ("US", "CA", 2, -0.5)]
