"""Sets of tags that many videos use together, of any size.

Videos of one channel often share thirty tags, which hold a billion subsets with the same
support. So only closed sets are built: those that no further tag can join without losing a
video. Each closed set is reached from exactly one smaller one, by adding a tag and taking
in all tags that the remaining videos share (prefix-preserving closure extension, as in the
LCM algorithm). Spark extends all sets of one generation together.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, functions as F

from trendlake.operators.broadcast import checked_broadcast
from trendlake.session import stored

# Stands in every video's set and sorts before all tags, so the first generation needs no rule of its own.
ANY = ""


def frequent_only(sets: DataFrame, support: int, size: int) -> DataFrame:
    """Tag sets (video_id, tags) without rare tags, equal ones counted together, as tags and videos.

    Left out are tags of fewer than ``support`` videos, which are in no result, and then sets
    with fewer than ``size`` tags, which support none.
    """
    tags = sets.where(F.size("tags") >= size).select("video_id", F.explode("tags").alias("tag"))
    frequent = tags.groupBy("tag").agg(F.count("*").alias("n")).where(F.col("n") >= support).select("tag")
    kept = tags.join(checked_broadcast(frequent), "tag").groupBy("video_id").agg(F.collect_list("tag").alias("tags"))
    return (kept.where(F.size("tags") >= size).groupBy(F.array_sort("tags").alias("tags"))
            .agg(F.count("*").alias("videos")))


def closures(members: DataFrame, support: int) -> DataFrame:
    """The closed set of every (base, added) whose supporting videos are ``members``.

    ``base`` is the closed set it grew from and ``added`` the new tag. Returns base, added,
    closed, videos and more (the tags to add next). A closed set that holds further tags before
    ``added`` is reached from another base and is left out here.
    """
    counts = (members.select("base", "added", "videos", F.explode("tags").alias("tag"))
              .groupBy("base", "added", "tag").agg(F.sum("videos").alias("n")).where(F.col("n") >= support))
    groups = counts.groupBy("base", "added").agg(
        F.max("n").alias("videos"), F.array_sort(F.collect_list(F.struct("tag", "n"))).alias("tags"))

    def chosen(keep: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter("tags", keep), lambda t: t["tag"])

    def before(tags: str) -> Column:
        return F.filter(tags, lambda tag: tag < F.col("added"))

    return (groups
            .withColumn("closed", chosen(lambda t: t["n"] == F.col("videos")))
            .withColumn("more", chosen(lambda t: (t["n"] < F.col("videos")) & (t["tag"] > F.col("added"))))
            .where(before("closed") == before("base"))
            .select("base", "added", "closed", "videos", "more"))


def closed_tag_sets(sets: DataFrame, support: int, size: int = 3) -> DataFrame:
    """All closed sets of at least ``size`` tags that at least ``support`` videos have: closed, videos.

    ``sets`` holds the distinct tags of every video (video_id, tags). Every generation is
    stored, so each is computed once; there are at most as many as the largest set has tags.
    """
    members = stored(frequent_only(sets, support, size).select(
        F.array().cast("array<string>").alias("base"), F.lit(ANY).alias("added"),
        F.concat(F.array(F.lit(ANY)), "tags").alias("tags"), "videos"), "tag-members")
    generations = []
    while True:
        found = stored(closures(members, support), "tag-closures")
        generations.append(found.select(F.array_remove("closed", ANY).alias("closed"), "videos"))
        growing = found.where(F.size("more") > 0).select("base", "added", "closed", "more")
        if growing.isEmpty():
            break
        members = stored(members.join(checked_broadcast(growing), ["base", "added"]).select(
            F.col("closed").alias("base"), F.explode(F.array_intersect("more", "tags")).alias("added"),
            "tags", "videos"), "tag-members")
    every = generations[0]
    for generation in generations[1:]:
        every = every.unionByName(generation)
    return every.where(F.size("closed") >= size)


def tag_sets(sets: DataFrame, min_share: float = 0.005, min_videos: int = 3) -> DataFrame:
    """Sets of three or more tags used together by at least ``min_videos`` videos and ``min_share`` of all.

    Of sets with the same supporting videos only the largest is listed. ``sets`` holds the
    distinct tags of every video that has any (video_id, tags).
    """
    total = sets.count()
    support = max(1, min_videos, math.ceil(Fraction(str(min_share)) * total))
    return closed_tag_sets(sets, support).select(
        F.array_join("closed", "|").alias("tags"), "videos", (F.col("videos") / F.lit(total)).alias("share"))
