"""Tag sets, checked against all intersections of the videos' tags."""

import random

import duckdb
import pytest

from support import data_dir
from trendlake.operators.tag_sets import closed_tag_sets, tag_sets
from trendlake.plans import queries

SCHEMA = "video_id string, tags array<string>"


def intersections(videos, support, size=3):
    """Every closed set is the intersection of the tags of some videos."""
    found = set()
    for tags in map(frozenset, videos):
        found |= {tags} | {tags & other for other in found}
    counts = {tags: sum(tags <= set(video) for video in videos) for tags in found if len(tags) >= size}
    return {(tuple(sorted(tags)), n) for tags, n in counts.items() if n >= support}


def rows(spark, videos):
    return spark.createDataFrame([(str(at), sorted(tags)) for at, tags in enumerate(videos)], SCHEMA)


@pytest.mark.parametrize("seed", range(3))
def test_equals_all_intersections(spark, seed):
    rng = random.Random(seed)
    topics = [rng.sample("abcdefghijkl", 6) for _ in range(3)]
    videos = [set(rng.sample(rng.choice(topics), rng.randint(1, 6)) + rng.sample("lmnop", rng.randint(0, 2)))
              for _ in range(25)]
    found = {(tuple(r.closed), r.videos) for r in closed_tag_sets(rows(spark, videos), 3).collect()}
    assert found == intersections(videos, 3) != set()


def test_many_shared_tags_give_one_set(spark):
    tags = [f"tag {at:02}" for at in range(40)]
    found = tag_sets(rows(spark, [tags] * 4 + [["other"]]), min_share=0.8).collect()
    assert [(r.tags, r.videos, r.share) for r in found] == [("|".join(tags), 4, 0.8)]


def test_exact_share_is_enough(spark):
    videos = [["a", "b", "c"]] * 7 + [["x"]] * 993
    assert tag_sets(rows(spark, videos), min_share=0.007).count() == 1
    assert tag_sets(rows(spark, videos), min_share=0.0071).count() == 0


def test_no_videos(spark):
    assert tag_sets(rows(spark, [])).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_full_tables(spark, sf):
    """Three-tag subsets counted in full: a subset has the support of the smallest closed set around it."""
    base = data_dir(sf)
    con = duckdb.connect()
    videos = con.sql(f"""
        SELECT list(DISTINCT tag) FROM (
            SELECT video_id, lower(regexp_replace(unnest(string_split(tags, '|')), '^[ \\t-\\r]+|[ \\t-\\r]+$', '', 'g')) AS tag
            FROM '{base}/trending_rows.parquet' WHERE video_id IS NOT NULL)
        WHERE tag NOT IN ('', '[none]') GROUP BY video_id""").fetchall()
    con.execute("CREATE TABLE videos AS SELECT unnest(?::VARCHAR[][]) AS tags", [[v[0] for v in videos]])
    support = max(3, -(-len(videos) // 200))
    con.execute("CREATE TABLE tagged AS SELECT id, unnest(tags) AS tag FROM (SELECT row_number() OVER () AS id, tags FROM videos)")
    con.execute(f"DELETE FROM tagged WHERE tag IN (SELECT tag FROM tagged GROUP BY tag HAVING count(*) < {support})")
    triples = con.sql(f"""
        SELECT a.tag, b.tag, c.tag, count(*) FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag < b.tag
        JOIN tagged c ON b.id = c.id AND b.tag < c.tag GROUP BY ALL HAVING count(*) >= {support}""").fetchall()
    found = [(set(r.tags.split("|")), r.videos, r.share) for r in queries.tag_sets(spark, base).collect()]
    sets = [set(v[0]) for v in videos]
    for tags, n, share in found:
        holders = [video for video in sets if tags <= video]
        assert len(holders) == n >= support and set.intersection(*holders) == tags and share == n / len(videos)
    for *tags, n in triples:
        assert max((m for closed, m, _ in found if closed >= set(tags)), default=0) == n
