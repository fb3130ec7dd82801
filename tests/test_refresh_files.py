"""The daily run from landed files: responses, raw CSV and category documents."""

import json
import os

from trendlake.__main__ import main
from trendlake.plans import jobs
from trendlake.schemas import RAW_VIDEO_COLUMNS
from trendlake.sinks.writers import write_raw_videos

# A made-up landing area: one chart response for US, one raw CSV row for US, one category list.
RESPONSE = {"items": [
    {"id": "v1", "snippet": {"title": "T", "channelTitle": "C", "categoryId": "10", "publishedAt": "2024-01-01T00:00:00Z",
                             "thumbnails": {"default": {"url": "u"}}},
     "statistics": {"viewCount": "100"}},
    {"id": "v2", "snippet": {"categoryId": "99", "thumbnails": {"default": {"url": "u"}}}, "statistics": {}},
]}
CATEGORIES = {"items": [{"id": "10", "snippet": {"title": "Music", "assignable": True}}]}


def test_refresh_from_files(spark, tmp_path):
    root = tmp_path / "landing"
    page = root / "videos" / "region=US" / "snapshot_date=2024-01-02" / "run=a" / "page-1.json"
    page.parent.mkdir(parents=True)
    page.write_text(json.dumps(RESPONSE))
    cats = root / "categories" / "US_category_details.json"
    cats.parent.mkdir(parents=True)
    cats.write_text(json.dumps(CATEGORIES, indent=2))
    row = dict.fromkeys(RAW_VIDEO_COLUMNS, "")
    row.update(video_id="v9", trending_date="2024-01-02", categoryId="10", views="5", likes="1", dislikes="0",
               comment_count="0", publish_time="2024-01-01T00:00:00Z", comments_disabled="false",
               ratings_disabled="false", video_error_or_removed="false")
    cols = ", ".join(f"`{c}` string" for c in RAW_VIDEO_COLUMNS + ["region"])
    write_raw_videos(spark.createDataFrame([tuple(row[c] for c in RAW_VIDEO_COLUMNS) + ("US",)], cols),
                  os.path.join(root, "raw"))
    lake = jobs.Lake(str(tmp_path / "lake"), database="tl_test_files")
    summary = jobs.refresh_from_files(spark, str(root), lake).collect()
    assert len(summary) == 2
    assert sum(r["rows"] for r in summary) == 2 and sum(r["total_views"] for r in summary) == 105
    assert {r["region"] for r in summary} == {"US"}
    kept = []
    for _ in range(2):
        main(["refresh", "--landing", str(root), "--lake", str(tmp_path / "named"), "--database", "tl_test_named"])
        kept.append([sorted(map(str, spark.table(f"tl_test_named.{name}").collect()))
                     for name in ("cleansed_videos", "categories", "analytics")])
    assert kept[0] == kept[1] and all(kept[0])
