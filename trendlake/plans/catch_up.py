"""One lasting lake that regular runs bring up to date, each taking in only what is new.

Every run writes what arrived since the last one into partitions of its own: chart rows,
category items, and the ids of pages that a later landing of their path replaces. Views put these
parts together, so the lake reads like one that a full refresh built from everything that has arrived.
The analytics table is published again only where a run changes it: for new rows, for rows of
replaced pages, and for regions whose categories changed.

A run is complete once it is in the run log, which is written last. A run that failed is simply
repeated: it writes the same partitions again.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlake.operators import categories as C
from trendlake.operators import cleanse as CL
from trendlake.operators import enrich as E
from trendlake.operators.broadcast import checked_broadcast
from trendlake.plans import inputs, jobs
from trendlake.plans.jobs import Lake
from trendlake.schemas import CATEGORY_COLUMNS, CLEANSED_COLUMNS, ENRICHED_COLUMNS, RAW_ROW_COLUMNS
from trendlake.session import stored
from trendlake.sinks import writers as W
from trendlake.sources import files

RUN = "run"
EFFECT_COLUMNS = ["run", "region", "published_rows", "added_rows", "last_chart_date"]


def _write(df: DataFrame, lake: Lake, name: str, *partitions: str) -> None:
    """Replace the given run's partitions of a table by ``df``."""
    W.write_catalog_table(df, lake.table(name), lake.path(name), "overwrite_partitions", [RUN, *partitions])


def _known(spark: SparkSession, lake: Lake, name: str) -> DataFrame | None:
    known = W.register_table(spark, lake.table(name), lake.path(name), [RUN])
    return spark.table(lake.table(name)) if known else None


def completed_runs(spark: SparkSession, lake: Lake) -> dict[str, dt.datetime | None]:
    """The runs that are complete, with the time up to which each took in files (NULL if not by time)."""
    done = _known(spark, lake, "runs")
    return {} if done is None else {row.run: row.until for row in done.collect()}


def run_effects(spark: SparkSession, lake: Lake) -> DataFrame:
    """What every run left and added, per region: run, region, published_rows, added_rows, last_chart_date."""
    return spark.table(lake.table("run_effects")).select(*EFFECT_COLUMNS)


def catch_up(spark: SparkSession, lake: Lake, run: str, pages: DataFrame, raw_rows: DataFrame, category_docs: DataFrame,
             until: dt.datetime | None = None) -> bool:
    """Take the arrivals of one run into the lake; False if the run was complete before.

    Runs are taken in the order of their names. ``pages``, ``raw_rows`` and ``category_docs`` hold
    only what arrived since the last run.
    """
    done = completed_runs(spark, lake)
    if run in done:
        return False
    if done and run < max(done):
        raise ValueError(f"run {run} comes before {max(done)}, which is complete")
    tag = F.lit(run).alias(RUN)
    _take_in_pages_and_rows(spark, lake, run, pages, raw_rows)
    before = _known(spark, lake, "category_items")
    before = None if before is None else C.category_dimension(before.where(F.col(RUN) < run))
    _write(C.flatten_categories(category_docs).select(*CATEGORY_COLUMNS, tag), lake, "category_items", "region")
    W.write_partitioned_parquet(C.invalid_category_documents(category_docs).withColumn(RUN, tag),
                                lake.path("quarantine/category_docs"), [RUN], "overwrite_partitions")
    _define_views(spark, lake)
    _publish(spark, lake, run, before)
    _log(spark, lake, run, max(done, default=None))
    _write(spark.createDataFrame([(until, run)], "until timestamp, run string"), lake, "runs")
    return True


def _take_in_pages_and_rows(spark: SparkSession, lake: Lake, run: str, pages: DataFrame, raw_rows: DataFrame) -> None:
    """Write the run's chart rows, its page landings and the earlier pages that these replace."""
    tag = F.lit(run).alias(RUN)
    folder = f"{RUN}={run}"
    ingested = jobs.ingest_pages_job(pages, lake.path(f"raw/statistics/{folder}"), lake.path(f"quarantine/{folder}"),
                                     lake.path(f"staging/chart_items/{folder}"))
    from_pages = ingested.select(*[c for c in RAW_ROW_COLUMNS if c not in ("file_path", "file_modified_at")],
                                 F.col("path").alias("file_path"), F.col("landed_at").alias("file_modified_at"), "page_id")
    raw = raw_rows.select(*RAW_ROW_COLUMNS, F.lit(None).cast("long").alias("page_id")).unionByName(from_pages)
    _write(raw.select(*CL.cleansed_columns(), "page_id", tag).hint("rebalance", "region"), lake, "chart_rows", "region")
    W.write_partitioned_parquet(CL.quarantined_rows(raw).withColumn(RUN, tag), lake.path("quarantine/raw_rows"), [RUN],
                                "overwrite_partitions")
    landed = pages.select("path", "page_id").distinct()
    earlier = _known(spark, lake, "landings")
    replaced = landed.limit(0).select("page_id") if earlier is None else (
        earlier.where(F.col(RUN) < run).join(landed.select("path").distinct(), "path", "left_semi").select("page_id"))
    _write(replaced.select("page_id", tag), lake, "replaced_pages")
    _write(landed.select("*", tag), lake, "landings")


def _define_views(spark: SparkSession, lake: Lake) -> None:
    """The tables as a full refresh would leave them."""
    def columns(names: list[str]) -> str:
        return ", ".join(f"r.`{name}`" for name in names)

    spark.sql(f"""CREATE OR REPLACE VIEW {lake.table('cleansed_videos')} AS SELECT {columns([*CLEANSED_COLUMNS, RUN])}
                  FROM {lake.table('chart_rows')} r LEFT ANTI JOIN {lake.table('replaced_pages')} p ON r.page_id = p.page_id""")
    spark.sql(f"""CREATE OR REPLACE VIEW {lake.table('categories')} AS SELECT {columns(CATEGORY_COLUMNS)}
                  FROM {lake.table('category_items')} r""")


def _within(parts: set[tuple[str, str]]) -> Column:
    """Whether a row's run and region are among ``parts``, told from these columns alone, so that only their folders are read."""
    regions, found = defaultdict(set), F.lit(False)
    for run, region in parts:
        regions[run].add(region)
    alike = defaultdict(list)
    for run, held in regions.items():
        alike[frozenset(held)].append(run)
    for held, runs in alike.items():
        found = found | (F.col(RUN).isin(runs) & F.col("region").isin(list(held)))
    return found


def _partitions(df: DataFrame) -> set[tuple[str, str]]:
    return {(row.run, row.region) for row in df.select(RUN, "region").where("region is not null").distinct().collect()}


def _publish(spark: SparkSession, lake: Lake, run: str, before: DataFrame | None) -> None:
    """Publish the analytics partitions that the run changes, and empty those left without rows.

    Partitions are runs and regions, so their list is short.
    """
    rows, categories = spark.table(lake.table("chart_rows")), spark.table(lake.table("categories"))
    now = C.category_dimension(categories)
    # Each side holds a category once, so a category found once is new, gone or different.
    both = now if before is None else now.unionByName(before)
    changed = {row.region for row in both.groupBy(*now.columns).count().where("count = 1").select("region").distinct().collect()}
    replaced = spark.table(lake.table("replaced_pages")).where(F.col(RUN) == run).select("page_id")
    wanted = {part for part in _partitions(rows) if part[0] == run or part[1] in changed}
    wanted |= _partitions(rows.join(checked_broadcast(replaced), "page_id", "left_semi"))
    known = _known(spark, lake, "published_rows")
    held = set() if known is None else wanted & _partitions(known)
    videos = spark.table(lake.table("cleansed_videos"))
    published = E.enrich_videos(videos.where(_within(wanted)), categories, keep=(RUN,))
    _write(published.hint("rebalance", RUN, "region"), lake, "published_rows", "region")
    table = lake.table("published_rows")
    if held:
        kept = videos.where(_within(held)).join(checked_broadcast(now.select("region", "categoryid")), ["region", "categoryid"], "left_semi")
        jobs._clear_partitions(spark, table, [RUN, "region"], sorted(held - _partitions(kept)))
    spark.sql(f"""CREATE OR REPLACE VIEW {lake.table('analytics')} AS
                  SELECT {', '.join(f'`{name}`' for name in ENRICHED_COLUMNS)} FROM {table}""")


def _log(spark: SparkSession, lake: Lake, run: str, previous: str | None) -> None:
    now = spark.table(lake.table("analytics")).groupBy("region").agg(
        F.count("*").alias("published_rows"), F.max("trending_date").alias("last_chart_date"))
    if previous is None:
        now = now.withColumn("before", F.lit(0))
    else:
        last = spark.table(lake.table("run_effects")).where(F.col(RUN) == previous)
        now = now.join(last.select("region", F.col("published_rows").alias("before")), "region", "left")
    added = (F.col("published_rows") - F.coalesce("before", F.lit(0))).alias("added_rows")
    _write(now.select("region", "published_rows", added, "last_chart_date", F.lit(run).alias(RUN)), lake, "run_effects")


def catch_up_from_files(spark: SparkSession, landing_dir: str, lake: Lake, now: dt.datetime | None = None) -> str | None:
    """Take in the files that landed since the last run; the run's name, or None if there are none.

    ``landing_dir`` holds ``videos/``, ``raw/`` and ``categories/``. Files count by their modification
    time; those modified from ``now`` (the start of the run) on are left to the next run.
    """
    done = completed_runs(spark, lake)
    now = now or dt.datetime.now(dt.timezone.utc)
    since = max((until for until in done.values() if until is not None), default=None)

    def new(df: DataFrame, arrival: str) -> DataFrame:
        fresh = df.where(F.col(arrival) < F.lit(now))
        return fresh if since is None else fresh.where(F.col(arrival) >= F.lit(since))

    root = landing_dir.rstrip("/")
    pages = new(files.read_video_responses(spark, f"{root}/videos"), "landed_at")
    raw = new(files.read_raw_videos(spark, f"{root}/raw"), "file_modified_at")
    docs = new(files.read_category_documents(spark, f"{root}/categories"), "landed_at")
    if pages.isEmpty() and raw.isEmpty() and docs.isEmpty():
        return None
    run = f"files-{len(done) + 1:08d}"
    catch_up(spark, lake, run, pages, raw, docs, now)
    return run


def catch_up_by_month(spark: SparkSession, base_dir: str, lake: Lake) -> None:
    """One run for each calendar month (UTC) in which anything arrived.

    Arrivals are first stored by month, so that each run reads its own month only. They are dealt out
    evenly, since parsing pages takes long and a few files can hold them all.
    """
    arrivals = [(inputs.pages(spark, base_dir), "landed_at", ["page_id"]),
                (inputs.raw_rows(spark, base_dir), "file_modified_at", ["video_id", "file_path"]),
                (inputs.category_docs(spark, base_dir), "landed_at", ["doc_id"])]
    months = set()
    for table, arrival, _ in arrivals:
        months |= {row[0] for row in table.select(F.date_format(arrival, "yyyy-MM")).distinct().collect()}
    todo = sorted(months - {None} - set(completed_runs(spark, lake)))
    if not todo:
        return
    pieces = 2 * spark.sparkContext.defaultParallelism
    by_month = []
    for table, arrival, keys in arrivals:
        new = table.withColumn("_month", F.date_format(arrival, "yyyy-MM")).where(F.col("_month").isin(todo))
        by_month.append(stored(new.repartition(pieces, *keys), "arrivals", ["_month"]))
    for name in todo:
        catch_up(spark, lake, name, *[table.where(F.col("_month") == name).drop("_month") for table in by_month])


def catch_up_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring a lake up to date month by month; returns each run's effect per region."""
    lake = jobs.scratch_lake(spark, "catch-up")
    catch_up_by_month(spark, base_dir, lake)
    effects = run_effects(spark, lake)
    return effects.select(F.to_date(F.concat(RUN, F.lit("-01"))).alias("run_month"), *EFFECT_COLUMNS[1:])
