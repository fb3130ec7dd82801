"""Find credentials in texts and tell examples from live ones by who owns them.

A credential pasted from documentation turns up with many owners, or all over one owner's
repositories; one that few repositories of a single owner hold looks live. Candidates are
counted across the whole corpus by a hash of their value. Copies of one text count once, since
they say nothing about who else uses a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trendlake.session import stored


# Kinds in the order in which spans at the same place are listed: pattern, the part that holds
# the value (0: all of it) and its least length.
KINDS = {
    "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
               r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
LIVE = "live"
SPAN = "struct<start:int,rank:int,kind:string,stop:int,value:string>"


def spans(text: Column, kind: str) -> Column:
    """The places where ``kind`` occurs, as structs of SPAN in code points.

    Splitting at the matches gives the text between them, so a match starts after all text
    and matches before it. Matches whose value is too short are dropped afterwards, since they
    still use up their characters.
    """
    pattern, group, least = KINDS[kind]
    rank = list(KINDS).index(kind)
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(held: Column, part: Column) -> Column:
        start = held["at"] + F.length(part["gap"])
        stop = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        stop.alias("stop"), part["value"].alias("value"))
        return F.struct(stop.alias("at"), F.when(F.length(part["value"]) >= least, F.array_append(held["spans"], span))
                        .otherwise(held["spans"]).alias("spans"))

    empty = F.array().cast(f"array<{SPAN}>")
    listed = F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda held: held["spans"])
    return F.when(text.rlike(pattern), listed.cast(f"array<{SPAN}>")).otherwise(empty)


def candidates(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """doc_id, repository, owner, text_key and spans of every row of ``docs`` (text). NULL texts have no spans."""
    text = F.coalesce(F.col("text"), F.lit(""))
    every = F.array_sort(F.concat(*[spans(text, kind) for kind in KINDS]))
    return docs.select("doc_id", repository.alias("repository"), owner.alias("owner"), F.xxhash64("text").alias("text_key"),
                       every.alias("spans"))


def ownership(found: DataFrame) -> DataFrame:
    """How many repositories and owners hold each candidate value: value_hash, n_repositories, n_owners.

    ``found`` has value_hash, text_key, repository and owner. Equal texts count once, for the
    first of their owners and repositories. Repeats are removed before the counting, first
    within each task. An unknown repository or owner counts as one of its own.
    """
    return (found.groupBy("value_hash", "text_key").agg(F.min(F.struct("owner", "repository")).alias("first"))
            .groupBy("value_hash", "first.owner", "first.repository").agg(F.lit(1).alias("one"))
            .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value_hash").agg(F.sum("repositories").alias("n_repositories"), F.count("*").alias("n_owners")))


def scanned(docs: DataFrame, repository: Column, owner: Column, max_owners: int = 1,
            max_repositories: int = 2) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text) with the verdict on their values.

    Returns doc_id, spans (SPAN) and live: the spans whose value at most ``max_owners`` owners
    hold in at most ``max_repositories`` repositories. Rows without secrets have empty arrays;
    repeated rows are judged each on its own, and their copies of a value count once.
    """
    rows = stored(candidates(docs, repository, owner).withColumn("row", F.monotonically_increasing_id()), "secrets")
    values = (rows.where(F.size("spans") > 0)
              .select("row", "repository", "owner", "text_key", F.explode("spans").alias("span"))
              .withColumn("value_hash", F.sha2("span.value", 256)))
    few = (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)
    live = (values.join(ownership(values).where(few).select("value_hash"), "value_hash")
            .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("live")))
    return (rows.join(live, "row", "left")
            .select("doc_id", "spans", F.coalesce("live", F.array().cast(f"array<{SPAN}>")).alias("live")))


def redacted(docs: DataFrame, repository: Column, owner: Column, max_owners: int = 1, max_repositories: int = 2,
             mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking value replaced by ``mark``; all rows and columns stay.

    Values that many owners or repositories share are examples and stay. n_chars, if there, follows the new text.
    Only texts with candidates meet the verdicts; the others are passed through.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    suspect = F.lit(False)
    for pattern, _, _ in KINDS.values():
        suspect = suspect | text.rlike(pattern)
    held = docs.where(suspect).select(F.struct("*").alias("doc"), F.sha2("text", 256).alias("digest"))
    judged = scanned(docs.where(suspect).withColumn("doc_id", F.sha2("text", 256)), repository, owner, max_owners,
                     max_repositories)
    verdicts = (judged.where(F.size("live") > 0).groupBy(F.col("doc_id").alias("digest"))
                .agg(F.first("live").alias("live")))
    # Values are replaced longest first, so that one inside another cannot break it up.
    ordered = F.expr("""array_sort(array_distinct(live.value), (a, b) -> length(b) - length(a))""")
    clean = F.aggregate(ordered, F.col("doc.text"), lambda held, value: F.replace(held, value, F.lit(mark)))
    cleaned = (held.join(verdicts, "digest", "left")
               .withColumn("clean", F.when(F.col("live").isNull(), F.col("doc.text")).otherwise(clean)))
    columns = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return docs.where(~suspect).unionByName(cleaned.select(*[
        columns[name].cast(docs.schema[name].dataType).alias(name) if name in columns
        else F.col("doc")[name].alias(name) for name in docs.columns]))
