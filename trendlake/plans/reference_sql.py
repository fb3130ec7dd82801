"""Reference SQL (DuckDB dialect) for queries whose result can be stated exactly.

Each constant computes, over the landing tables registered as views under their
own names, the same rows as the query of the same name in
:mod:`trendlake.plans.queries` or :mod:`trendlake.plans.jobs`. The tests run both
and compare them. The shared fragments spell out cleansing, category flattening,
the per-region category dimension and the latest snapshot once.
"""

from __future__ import annotations


def _int(expr: str) -> str:
    """Trimmed optionally signed decimal text to BIGINT, NULL otherwise."""
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({expr}) AS BIGINT) END")


def _flag(expr: str) -> str:
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({expr}, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{2}}') "
            f"THEN CAST(try_strptime('20' || substr({expr}, 7, 2) || '-' || substr({expr}, 4, 2) || '-' "
            f"|| substr({expr}, 1, 2), '%Y-%m-%d') AS DATE) END")


def _legacy_date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{2}}') "
            f"THEN CAST(try_strptime('20' || substr({expr}, 7, 2) || '-' || substr({expr}, 4, 2) || '-' "
            f"|| substr({expr}, 1, 2), '%Y-%m-%d') AS DATE) END")


def _region(expr: str) -> str:
    return f"nullif(regexp_extract({expr}, 'region=([^/]*)', 1), '')"


_INSTANT = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z'"

def _cleansed_cte(source: str) -> str:
    return CLEANSED_CTE.replace("FROM trending_rows", f"FROM {source}")


CLEANSED_CTE = f"""
cleansed AS (
  SELECT video_id, {_date('trending_date')} AS trending_date, title, channelTitle,
         {_int('categoryId')} AS categoryid,
         CASE WHEN regexp_full_match(publish_time, {_INSTANT}) THEN TRY_CAST(publish_time AS TIMESTAMPTZ) END
           AS publish_time,
         tags, {_int('views')} AS views, {_int('likes')} AS likes, {_int('dislikes')} AS dislikes,
         {_int('comment_count')} AS comment_count, thumbnail_link,
         {_flag('comments_disabled')} AS comments_disabled, {_flag('ratings_disabled')} AS ratings_disabled,
         {_flag('video_error_or_removed')} AS video_error_or_removed, description,
         {_region('file_path')} AS region, file_path, file_modified_at
  FROM trending_rows
)"""

CATEGORIES_CTE = f"""
cat_docs AS (
  SELECT doc_id, landed_at,
         CASE WHEN regexp_matches(path, '_category_details[.]json$')
              THEN regexp_extract(path, '([^/]*)_category_details[.]json$', 1) END AS region,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END END AS doc
  FROM category_docs
),
cat_items AS (
  SELECT region, doc_id, landed_at, CAST(t.i AS INTEGER) AS item_index,
         json_extract(doc, '$.items[' || t.i || ']') AS item
  FROM cat_docs,
       range(CAST(CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_array_length(doc, '$.items')
                       ELSE 0 END AS BIGINT)) AS t(i)
  WHERE doc IS NOT NULL
),
categories AS (
  SELECT region, doc_id, landed_at, item_index,
         json_extract_string(item, '$.kind') AS kind, json_extract_string(item, '$.etag') AS etag,
         json_extract_string(item, '$.id') AS id,
         {_int("json_extract_string(item, '$.id')")} AS categoryid,
         json_extract_string(item, '$.snippet.title') AS snippet_title,
         TRY_CAST(json_extract(item, '$.snippet.assignable') AS BOOLEAN) AS snippet_assignable,
         json_extract_string(item, '$.snippet.channelId') AS snippet_channel_id
  FROM cat_items
)"""

DIMENSION_CTE = """
dim AS (
  SELECT region, categoryid, snippet_title AS category_title, snippet_assignable AS category_assignable
  FROM (SELECT *, row_number() OVER (PARTITION BY region, categoryid
                                     ORDER BY landed_at DESC, snippet_title ASC NULLS LAST, doc_id DESC) AS rn
        FROM categories WHERE categoryid IS NOT NULL AND region IS NOT NULL)
  WHERE rn = 1
),
enriched AS (
  SELECT c.*, d.category_title, d.category_assignable
  FROM cleansed c JOIN dim d ON c.region = d.region AND c.categoryid = d.categoryid
)"""

LATEST_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY region, video_id
                                 ORDER BY trending_date DESC NULLS LAST, file_modified_at DESC NULLS LAST,
                                          views DESC NULLS LAST) AS rn
    FROM enriched)
  WHERE rn = 1
)"""

PRESENCE_CTE = """
presence AS (
  SELECT DISTINCT region, video_id, trending_date FROM cleansed
  WHERE region IS NOT NULL AND video_id IS NOT NULL AND trending_date IS NOT NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


WITH_CLEANSED = _with(CLEANSED_CTE)
WITH_ENRICHED = _with(CLEANSED_CTE, CATEGORIES_CTE, DIMENSION_CTE)
WITH_LATEST = _with(CLEANSED_CTE, CATEGORIES_CTE, DIMENSION_CTE, LATEST_CTE)
WITH_PRESENCE = _with(CLEANSED_CTE, PRESENCE_CTE)

# ---------------------------------------------------------------- raw rows

CLEANSE_VIDEOS_SQL = WITH_CLEANSED + "SELECT * FROM cleansed"

REGION_FROM_PATH_SQL = f"""
SELECT file_path, {_region('file_path')} AS region, COUNT(*) AS rows
FROM trending_rows GROUP BY file_path"""

CAST_VIDEO_COLUMNS_SQL = f"""
SELECT video_id, file_path, {_int('categoryId')} AS categoryid, {_int('views')} AS views,
       {_int('likes')} AS likes, {_int('dislikes')} AS dislikes, {_int('comment_count')} AS comment_count
FROM trending_rows"""

PARSE_TRENDING_DATE_SQL = f"""
SELECT trending_date, {_date('trending_date')} AS parsed, {_legacy_date('trending_date')} AS legacy,
       COUNT(*) AS rows
FROM trending_rows WHERE trending_date IS NOT NULL GROUP BY trending_date"""

DEDUPE_RAW_ROWS_SQL = """
SELECT video_id, trending_date, title, channelTitle, categoryId, publish_time, tags, views, likes, dislikes,
       comment_count, thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed, description,
       file_path, file_modified_at, COUNT(*) AS copies
FROM trending_rows
GROUP BY ALL"""

RAW_ROW_QUARANTINE_SQL = WITH_CLEANSED + """
, checked AS (
  SELECT video_id, file_path, description,
         list_filter([
           CASE WHEN region IS NULL THEN 'region' END,
           CASE WHEN trending_date IS NULL THEN 'trending_date' END,
           CASE WHEN categoryid IS NULL THEN 'categoryid' END,
           CASE WHEN views IS NULL THEN 'views' END,
           CASE WHEN likes IS NULL THEN 'likes' END,
           CASE WHEN dislikes IS NULL THEN 'dislikes' END,
           CASE WHEN comment_count IS NULL THEN 'comment_count' END,
           CASE WHEN publish_time IS NULL THEN 'publish_time' END,
           CASE WHEN comments_disabled IS NULL THEN 'comments_disabled' END,
           CASE WHEN ratings_disabled IS NULL THEN 'ratings_disabled' END,
           CASE WHEN video_error_or_removed IS NULL THEN 'video_error_or_removed' END], lambda x: x IS NOT NULL)
           AS reasons
  FROM cleansed)
SELECT video_id, file_path, reasons, description IS NULL AS truncated FROM checked WHERE len(reasons) > 0"""

CHANNEL_TITLE_VARIANTS_SQL = """
WITH t AS (
  SELECT channelTitle, COUNT(*) AS rows,
         lower(trim(regexp_replace(channelTitle, '[\\s\\x0B\\x{85}\\p{Z}]+', ' ', 'g'))) AS norm
  FROM trending_rows WHERE channelTitle IS NOT NULL AND channelTitle <> '' GROUP BY channelTitle)
SELECT norm, list_sort(list(channelTitle)) AS variants, SUM(rows) AS rows
FROM t GROUP BY norm HAVING COUNT(*) >= 2"""

APPROX_HEAVY_CHANNELS_SQL = """
WITH c AS (SELECT channelTitle, COUNT(*) AS n FROM trending_rows WHERE channelTitle IS NOT NULL GROUP BY 1),
     t AS (SELECT SUM(n) AS total FROM c)
SELECT channelTitle, CAST(n AS DOUBLE) AS rows_est, n / total AS share_est
FROM c, t WHERE n >= 0.01 * total"""

# ---------------------------------------------------------------- cleansed rows

COVERAGE_GAPS_SQL = WITH_CLEANSED + """
, days AS (SELECT DISTINCT region, trending_date FROM cleansed
           WHERE region IS NOT NULL AND trending_date IS NOT NULL),
  nxt AS (SELECT region, trending_date, lead(trending_date) OVER (PARTITION BY region ORDER BY trending_date) AS nd
          FROM days)
SELECT region, CAST(g.d AS DATE) AS missing_date, CAST(nd - trending_date - 1 AS INTEGER) AS gap_days
FROM nxt, generate_series(trending_date + 1, nd - 1, INTERVAL 1 DAY) AS g(d)
WHERE nd - trending_date > 1"""

_TAGS = ("list_filter(list_transform(string_split(tags, '|'), "
         "lambda p: lower(regexp_replace(p, '^\\s+|\\s+$', '', 'g'))), lambda t: t <> '' AND t <> '[none]')")

TAG_FREQUENCY_SQL = WITH_CLEANSED + f"""
, vt AS (SELECT DISTINCT region, video_id, unnest({_TAGS}) AS tag FROM cleansed
         WHERE region IS NOT NULL AND video_id IS NOT NULL AND trending_date IS NOT NULL),
  c AS (SELECT region, tag, COUNT(*) AS videos FROM vt GROUP BY ALL),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY videos DESC, tag ASC) AS INTEGER) AS rank
        FROM c)
SELECT region, rank, tag, videos FROM r WHERE rank <= 20"""

TAG_PAIRS_SQL = WITH_CLEANSED + f"""
, vt AS (SELECT DISTINCT video_id, unnest({_TAGS}) AS tag FROM cleansed WHERE video_id IS NOT NULL),
  p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS videos
        FROM vt a JOIN vt b ON a.video_id = b.video_id AND a.tag < b.tag GROUP BY ALL),
  r AS (SELECT *, CAST(row_number() OVER (ORDER BY videos DESC, tag_a, tag_b) AS INTEGER) AS rank FROM p)
SELECT rank, tag_a, tag_b, videos FROM r WHERE rank <= 100"""

TITLE_TERMS_SQL = WITH_CLEANSED + """
, vt AS (SELECT DISTINCT region, video_id, lower(unnest(regexp_extract_all(title, '[\\p{L}\\p{Nd}]+'))) AS term
         FROM cleansed
         WHERE region IS NOT NULL AND video_id IS NOT NULL AND title IS NOT NULL),
  c AS (SELECT region, term, COUNT(*) AS videos FROM vt WHERE length(term) >= 2 GROUP BY ALL),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY videos DESC, term ASC) AS INTEGER) AS rank
        FROM c)
SELECT region, rank, term, videos FROM r WHERE rank <= 20"""

WEEKLY_CHANNEL_LEADERBOARD_SQL = WITH_CLEANSED + """
, d AS (SELECT DISTINCT region, CAST(date_trunc('week', trending_date) AS DATE) AS week_start, channelTitle,
                        video_id, trending_date
        FROM cleansed WHERE region IS NOT NULL AND video_id IS NOT NULL AND trending_date IS NOT NULL
                        AND channelTitle IS NOT NULL),
  c AS (SELECT region, week_start, channelTitle, COUNT(*) AS chart_days, COUNT(DISTINCT video_id) AS videos
        FROM d GROUP BY ALL),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region, week_start
                                          ORDER BY chart_days DESC, channelTitle ASC) AS INTEGER) AS rank FROM c)
SELECT region, week_start, rank, channelTitle, chart_days, videos FROM r WHERE rank <= 10"""

NEW_CHANNELS_PER_WEEK_SQL = WITH_CLEANSED + """
, w AS (SELECT DISTINCT region, channelTitle, CAST(date_trunc('week', trending_date) AS DATE) AS week_start
        FROM cleansed WHERE region IS NOT NULL AND video_id IS NOT NULL AND trending_date IS NOT NULL
                        AND channelTitle IS NOT NULL),
  f AS (SELECT *, week_start = min(week_start) OVER (PARTITION BY region, channelTitle) AS debut FROM w)
SELECT region, week_start, COUNT(*) AS active, COUNT(*) FILTER (WHERE debut) AS debuts,
       COUNT(*) FILTER (WHERE debut) / COUNT(*) AS debut_share
FROM f GROUP BY ALL"""

CHANNEL_REGION_REACH_SQL = WITH_CLEANSED + """
, d AS (SELECT DISTINCT channelTitle, region, video_id, trending_date FROM cleansed
        WHERE region IS NOT NULL AND video_id IS NOT NULL AND trending_date IS NOT NULL AND channelTitle IS NOT NULL),
  pr AS (SELECT channelTitle, region, COUNT(*) AS cd FROM d GROUP BY ALL),
  home AS (SELECT channelTitle, region AS home_region FROM (
             SELECT *, row_number() OVER (PARTITION BY channelTitle ORDER BY cd DESC, region ASC) AS rn FROM pr)
           WHERE rn = 1)
SELECT d.channelTitle, COUNT(DISTINCT d.region) AS regions, COUNT(DISTINCT d.video_id) AS videos,
       COUNT(*) AS chart_days, MIN(d.trending_date) AS first_seen, any_value(h.home_region) AS home_region
FROM d JOIN home h USING (channelTitle) GROUP BY d.channelTitle"""

PUBLISH_HOUR_PROFILE_SQL = WITH_CLEANSED + """
, f AS (SELECT region, video_id, MIN(publish_time) AS t FROM cleansed
        WHERE region IS NOT NULL AND video_id IS NOT NULL GROUP BY ALL HAVING MIN(publish_time) IS NOT NULL)
SELECT region, CAST(isodow(timezone('UTC', t)) AS INTEGER) AS weekday, CAST(hour(timezone('UTC', t)) AS INTEGER) AS hour,
       COUNT(*) AS videos
FROM f GROUP BY ALL"""

LATEST_VIDEO_SNAPSHOT_SQL = WITH_CLEANSED + """
, r AS (SELECT *, row_number() OVER (PARTITION BY region, video_id
                                     ORDER BY trending_date DESC NULLS LAST, file_modified_at DESC NULLS LAST,
                                              views DESC NULLS LAST) AS rn,
               COUNT(DISTINCT trending_date) OVER (PARTITION BY region, video_id) AS days_seen,
               COUNT(*) OVER (PARTITION BY region, video_id) AS rows
        FROM cleansed WHERE region IS NOT NULL AND video_id IS NOT NULL)
SELECT region, video_id, trending_date, file_modified_at, views, likes, comment_count, title, channelTitle,
       categoryid, days_seen, rows
FROM r WHERE rn = 1"""

TRENDING_STREAKS_SQL = WITH_PRESENCE + """
, i AS (SELECT *, trending_date - CAST(row_number() OVER (PARTITION BY region, video_id ORDER BY trending_date)
                                       AS INTEGER) AS island FROM presence),
  s AS (SELECT region, video_id, MIN(trending_date) AS streak_start, MAX(trending_date) AS streak_end,
               CAST(COUNT(*) AS INTEGER) AS days FROM i GROUP BY region, video_id, island)
SELECT *, days = MAX(days) OVER (PARTITION BY region, video_id) AS longest FROM s"""

DAYS_TO_TREND_SQL = WITH_PRESENCE + """
, f AS (SELECT region, video_id, MIN(trending_date) AS first_seen FROM presence GROUP BY ALL),
  p AS (SELECT video_id, CAST(timezone('UTC', MIN(publish_time)) AS DATE) AS published FROM cleansed
        WHERE video_id IS NOT NULL GROUP BY ALL)
SELECT f.region, f.video_id, f.first_seen, p.published, CAST(f.first_seen - p.published AS INTEGER) AS days_to_trend
FROM f LEFT JOIN p USING (video_id)"""

_CROSS = WITH_PRESENCE + """
, f AS (SELECT region, video_id, MIN(trending_date) AS d FROM presence GROUP BY ALL),
  cross_region AS (
    SELECT video_id, list_sort(list(region)) AS regions, CAST(COUNT(*) AS INTEGER) AS n_regions,
           arg_min(region, (d, region)) AS first_region, MIN(d) AS first_seen,
           CAST(MAX(d) - MIN(d) AS INTEGER) AS spread_days
    FROM f GROUP BY video_id HAVING COUNT(*) >= 2)
"""

CROSS_REGION_VIDEOS_SQL = _CROSS + "SELECT * FROM cross_region"

FIRST_REGION_TO_TREND_SQL = _CROSS + """
SELECT first_region, COUNT(*) AS videos_led, CAST(median(spread_days) AS DOUBLE) AS median_lead_days,
       MAX(spread_days) AS max_lead_days
FROM cross_region GROUP BY first_region"""

REGION_OVERLAP_SQL = WITH_PRESENCE + """
, rv AS (SELECT DISTINCT region, video_id FROM presence),
  sz AS (SELECT region, COUNT(*) AS n FROM rv GROUP BY region),
  sh AS (SELECT a.region AS region_a, b.region AS region_b, COUNT(*) AS shared
         FROM rv a JOIN rv b ON a.video_id = b.video_id AND a.region < b.region GROUP BY ALL)
SELECT region_a, region_b, shared, CAST(sa.n + sb.n - shared AS BIGINT) AS union_size,
       shared / (sa.n + sb.n - shared) AS jaccard
FROM sh JOIN sz sa ON sa.region = region_a JOIN sz sb ON sb.region = region_b"""

REGIONAL_LAG_MATRIX_SQL = WITH_PRESENCE + """
, f AS (SELECT region, video_id, MIN(trending_date) AS d FROM presence GROUP BY region, video_id)
SELECT a.region AS from_region, b.region AS to_region, COUNT(*) AS shared, median(b.d - a.d) AS median_lag_days
FROM f a JOIN f b ON a.video_id = b.video_id AND a.region <> b.region GROUP BY a.region, b.region"""

VIEW_VELOCITY_SQL = WITH_CLEANSED + """
, d AS (SELECT region, video_id, trending_date, views FROM (
          SELECT *, row_number() OVER (PARTITION BY region, video_id, trending_date
                                       ORDER BY file_modified_at DESC NULLS LAST, views DESC NULLS LAST) AS rn
          FROM cleansed WHERE region IS NOT NULL AND video_id IS NOT NULL AND trending_date IS NOT NULL)
        WHERE rn = 1),
  l AS (SELECT *, lag(trending_date) OVER w AS prev_date, lag(views) OVER w AS pv FROM d
        WINDOW w AS (PARTITION BY region, video_id ORDER BY trending_date))
SELECT region, video_id, trending_date, prev_date, CAST(trending_date - prev_date AS INTEGER) AS days,
       views - pv AS gain, (views - pv) / CAST(trending_date - prev_date AS DOUBLE) AS per_day
FROM l WHERE prev_date IS NOT NULL"""

APPROX_DISTINCT_VIDEOS_SQL = WITH_CLEANSED + """
SELECT region, CAST(date_trunc('month', trending_date) AS DATE) AS month,
       CAST(COUNT(DISTINCT video_id) AS DOUBLE) AS videos_est, CAST(COUNT(DISTINCT channelTitle) AS DOUBLE) AS channels_est
FROM cleansed WHERE region IS NOT NULL AND trending_date IS NOT NULL GROUP BY ALL"""

# ---------------------------------------------------------------- categories and enrichment

CLEANSE_CATEGORIES_SQL = _with(CATEGORIES_CTE) + "SELECT * FROM categories"

ENRICH_VIDEOS_SQL = WITH_ENRICHED + "SELECT * FROM enriched"

JOIN_CATEGORIES_SQL = _with(CLEANSED_CTE, CATEGORIES_CTE) + """
SELECT v.*, c.region AS category_region, c.doc_id, c.id, c.snippet_title
FROM cleansed v JOIN categories c ON c.categoryid = v.categoryid"""

UNMATCHED_CATEGORY_REPORT_SQL = WITH_ENRICHED + """
, um AS (SELECT c.* FROM cleansed c WHERE NOT EXISTS (
           SELECT 1 FROM dim d WHERE d.region = c.region AND d.categoryid = c.categoryid)),
  known AS (SELECT DISTINCT region FROM categories WHERE region IS NOT NULL)
SELECT um.region, um.categoryid, COUNT(*) AS rows, COUNT(DISTINCT video_id) AS videos,
       bool_or(k.region IS NOT NULL) AS region_known
FROM um LEFT JOIN known k ON k.region = um.region GROUP BY um.region, um.categoryid"""

_MEASURES = """
, per AS (SELECT region, video_id, {dim}, COUNT(*) AS n FROM enriched {where} GROUP BY ALL),
  lat AS (SELECT region, video_id, {dim}, views FROM (
            SELECT *, row_number() OVER (PARTITION BY region, video_id
                                         ORDER BY trending_date DESC NULLS LAST, file_modified_at DESC NULLS LAST,
                                                  views DESC NULLS LAST, {dim} ASC) AS rn
            FROM enriched {where}) WHERE rn = 1),
  m AS (SELECT p.region, p.{dim}, SUM(p.n) AS appearances, COUNT(*) AS videos,
               CAST(COALESCE(SUM(l.views), 0) AS BIGINT) AS total_views
        FROM per p LEFT JOIN lat l ON l.region = p.region AND l.video_id = p.video_id AND l.{dim} = p.{dim}
        GROUP BY p.region, p.{dim}),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY total_views DESC, {dim} ASC) AS INTEGER)
                  AS rank FROM m)
"""

POPULAR_CATEGORIES_SQL = WITH_ENRICHED + _MEASURES.format(dim="categoryid", where="") + """
, t AS (SELECT DISTINCT region, categoryid, category_title AS title FROM enriched)
SELECT r.region, rank, r.categoryid, t.title, CAST(appearances AS BIGINT) AS appearances, videos, total_views
FROM r JOIN t ON t.region = r.region AND t.categoryid = r.categoryid WHERE rank <= 3"""

TOP_CREATORS_SQL = WITH_ENRICHED + _MEASURES.format(dim="channelTitle", where="WHERE channelTitle IS NOT NULL") + """
SELECT region, rank, channelTitle, CAST(appearances AS BIGINT) AS appearances, videos, total_views
FROM r WHERE rank <= 3"""

REGIONAL_TRENDS_SQL = WITH_ENRICHED + """
, d AS (SELECT region, trending_date, COUNT(DISTINCT video_id) AS videos, COUNT(*) AS rows,
               CAST(COALESCE(SUM(views), 0) AS BIGINT) AS total_views,
               CAST(COALESCE(SUM(likes), 0) AS BIGINT) AS total_likes,
               CAST(COALESCE(SUM(comment_count), 0) AS BIGINT) AS total_comments
        FROM enriched WHERE trending_date IS NOT NULL GROUP BY ALL)
SELECT *, total_views - lag(total_views) OVER (PARTITION BY region ORDER BY trending_date) AS views_change FROM d"""

ENGAGEMENT_BY_CATEGORY_SQL = WITH_LATEST + """
, a AS (SELECT region, categoryid, COUNT(*) AS videos, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS views,
               CAST(COALESCE(SUM(likes), 0) AS BIGINT) AS likes,
               CAST(COALESCE(SUM(comment_count), 0) AS BIGINT) AS comments
        FROM latest WHERE views > 0 GROUP BY ALL)
SELECT *, likes / views AS like_rate, comments / views AS comment_rate FROM a"""

COMMENTS_DISABLED_SHARE_SQL = WITH_LATEST + """
, a AS (SELECT region, categoryid, COUNT(*) AS videos,
               COUNT(*) FILTER (WHERE comments_disabled) AS comments_off,
               COUNT(*) FILTER (WHERE ratings_disabled) AS ratings_off
        FROM latest GROUP BY ALL)
SELECT *, comments_off / videos AS comments_off_share, ratings_off / videos AS ratings_off_share FROM a"""

VIEWS_ROLLUP_SQL = WITH_LATEST + """
SELECT CASE GROUPING(region, categoryid) WHEN 0 THEN 'category' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       region, categoryid, COUNT(*) AS videos, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS total_views
FROM latest GROUP BY ROLLUP (region, categoryid)"""

CATEGORY_SHARE_BY_DAY_SQL = WITH_ENRICHED + """
, c AS (SELECT region, trending_date, categoryid, any_value(category_title) AS title, COUNT(*) AS rows
        FROM enriched WHERE trending_date IS NOT NULL GROUP BY region, trending_date, categoryid)
SELECT *, rows / SUM(rows) OVER (PARTITION BY region, trending_date) AS share FROM c"""

MONTHLY_CATEGORY_TREND_SQL = WITH_ENRICHED + """
, c AS (SELECT region, CAST(date_trunc('month', trending_date) AS DATE) AS month, categoryid, COUNT(*) AS rows
        FROM enriched WHERE trending_date IS NOT NULL GROUP BY ALL),
  s AS (SELECT *, rows / SUM(rows) OVER (PARTITION BY region, month) AS share FROM c),
  rm AS (SELECT DISTINCT region, month FROM s)
SELECT s.region, s.month, s.categoryid, s.rows, s.share,
       CASE WHEN rm.month IS NOT NULL THEN COALESCE(p.share, 0.0) END AS prev_share,
       s.share - CASE WHEN rm.month IS NOT NULL THEN COALESCE(p.share, 0.0) END AS change
FROM s
LEFT JOIN rm ON rm.region = s.region AND rm.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN s p ON p.region = s.region AND p.categoryid = s.categoryid AND p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)"""

REGION_CATEGORY_AFFINITY_SQL = WITH_ENRICHED + """
, c AS (SELECT region, categoryid, COUNT(*) AS rows FROM enriched GROUP BY ALL),
  s AS (SELECT region, categoryid,
               rows / SUM(rows) OVER (PARTITION BY region) AS region_share,
               SUM(rows) OVER (PARTITION BY categoryid) / SUM(rows) OVER () AS global_share
        FROM c)
SELECT *, region_share / global_share AS lift FROM s"""

CHART_LONGEVITY_BY_CATEGORY_SQL = _with(CLEANSED_CTE, CATEGORIES_CTE, DIMENSION_CTE, LATEST_CTE, PRESENCE_CTE) + """
, i AS (SELECT *, trending_date - CAST(row_number() OVER (PARTITION BY region, video_id ORDER BY trending_date)
                                       AS INTEGER) AS island FROM presence),
  s AS (SELECT region, video_id, COUNT(*) AS days FROM i GROUP BY region, video_id, island)
SELECT s.region, l.categoryid, COUNT(DISTINCT s.video_id) AS videos, COUNT(*) AS streaks,
       AVG(s.days) AS avg_days, CAST(MAX(s.days) AS INTEGER) AS max_days
FROM s JOIN latest l ON l.region = s.region AND l.video_id = s.video_id GROUP BY s.region, l.categoryid"""

CATEGORY_TITLE_DRIFT_SQL = _with(CATEGORIES_CTE) + """
, ft AS (SELECT region, doc_id, landed_at, categoryid, arg_min_null(snippet_title, item_index) AS title
         FROM categories WHERE categoryid IS NOT NULL GROUP BY ALL),
  docs AS (SELECT region, doc_id, landed_at, lag(doc_id) OVER w AS before_id
           FROM (SELECT DISTINCT region, doc_id, landed_at FROM ft)
           WINDOW w AS (PARTITION BY region ORDER BY landed_at, doc_id))
SELECT n.region, n.categoryid, n.doc_id, n.landed_at AS changed_at, o.landed_at AS previous_landed_at,
       o.title AS old_title, n.title AS new_title
FROM ft n JOIN docs USING (doc_id) JOIN ft o ON o.doc_id = docs.before_id AND o.categoryid = n.categoryid
WHERE o.title IS DISTINCT FROM n.title"""

REBUILT_CATEGORIES_SQL = _with(CATEGORIES_CTE) + """
, kept AS (SELECT arg_max(doc_id, (landed_at, doc_id)) AS doc_id FROM cat_docs WHERE region <> '' GROUP BY region)
SELECT categories.* FROM categories JOIN kept USING (doc_id)"""

CATEGORY_HISTORY_SQL = _with(CATEGORIES_CTE) + """
, ft AS (SELECT region, doc_id, landed_at, categoryid, arg_min_null(snippet_title, item_index) AS title
         FROM categories WHERE categoryid IS NOT NULL GROUP BY ALL),
  docs AS (SELECT region, doc_id, landed_at,
                  row_number() OVER (PARTITION BY region ORDER BY landed_at, doc_id) AS seq,
                  lead(landed_at) OVER (PARTITION BY region ORDER BY landed_at, doc_id) AS next_landed
           FROM (SELECT DISTINCT region, doc_id, landed_at FROM ft)),
  sq AS (SELECT ft.*, docs.seq, docs.next_landed FROM ft JOIN docs USING (region, doc_id, landed_at)),
  st AS (SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1
                             OR (lag(title) OVER w IS DISTINCT FROM title) THEN 1 ELSE 0 END AS new_run
         FROM sq WINDOW w AS (PARTITION BY region, categoryid ORDER BY seq)),
  rn AS (SELECT *, SUM(new_run) OVER (PARTITION BY region, categoryid ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM st)
SELECT region, categoryid, arg_min_null(title, seq) AS title, MIN(landed_at) AS valid_from,
       arg_max_null(next_landed, seq) AS valid_to, arg_max_null(next_landed, seq) IS NULL AS is_current
FROM rn GROUP BY region, categoryid, run"""

# ---------------------------------------------------------------- chart pages

_SANITIZE = "replace(replace({}, chr(10), ''), '\"', '')"

PAGE_ITEMS_CTE = """
pages_parsed AS (
  SELECT page_id, path, fetched_at, landed_at,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END END AS doc
  FROM chart_pages
),
page_lists AS (
  SELECT *, CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items[*]') END AS lst
  FROM pages_parsed
),
page_items AS (
  SELECT page_id, path, fetched_at, landed_at, CAST(len(lst) AS INTEGER) AS n_items,
         CAST(unnest(range(len(lst))) AS INTEGER) AS position, unnest(lst) AS item
  FROM page_lists WHERE lst IS NOT NULL
),
checked_items AS (
  SELECT *,
         CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN json_extract_string(item, '$.id') END AS video_id,
         COALESCE(json_type(item, '$.snippet') = 'OBJECT', false) AS has_snippet,
         COALESCE(json_type(item, '$.statistics') = 'OBJECT', false) AS has_statistics,
         COALESCE(json_type(item, '$.snippet.thumbnails.default.url') = 'VARCHAR', false) AS has_thumbnail
  FROM page_items
),
reasoned_items AS (
  SELECT *, CASE WHEN video_id IS NULL THEN 'id' WHEN NOT has_snippet THEN 'snippet'
                 WHEN NOT has_statistics THEN 'statistics' WHEN NOT has_thumbnail THEN 'thumbnail' END AS reason
  FROM checked_items
)"""


def _text(path: str, default: str) -> str:
    return _SANITIZE.format(f"COALESCE(json_extract_string(item, '{path}'), '{default}')")


_FLAG_KEY = "CASE WHEN json_exists(item, '{}') THEN 'true' ELSE 'false' END"

PROJECTED_CTE = f"""
projected AS (
  SELECT page_id, position, path, landed_at, fetched_at,
         {_SANITIZE.format("json_extract_string(item, '$.id')")} AS video_id,
         strftime(timezone('UTC', fetched_at), '%Y-%m-%d') AS trending_date,
         {_text('$.snippet.title', '')} AS title,
         {_text('$.snippet.channelTitle', '')} AS channelTitle,
         {_text('$.snippet.categoryId', '')} AS categoryId,
         {_text('$.snippet.publishedAt', '')} AS publish_time,
         {_SANITIZE.format(
             "CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY' "
             "THEN array_to_string(CAST(json_extract(item, '$.snippet.tags') AS VARCHAR[]), '|') "
             "ELSE COALESCE(json_extract_string(item, '$.snippet.tags'), '[none]') END")} AS tags,
         {_text('$.statistics.viewCount', '0')} AS views,
         {_text('$.statistics.likeCount', '0')} AS likes,
         {_text('$.statistics.dislikeCount', '0')} AS dislikes,
         {_text('$.statistics.commentCount', '0')} AS comment_count,
         {_SANITIZE.format("json_extract_string(item, '$.snippet.thumbnails.default.url')")} AS thumbnail_link,
         {_FLAG_KEY.format('$.snippet.commentsDisabled')} AS comments_disabled,
         {_FLAG_KEY.format('$.snippet.ratingsDisabled')} AS ratings_disabled,
         'false' AS video_error_or_removed,
         {_text('$.snippet.description', '')} AS description
  FROM reasoned_items WHERE reason IS NULL
)"""

_RAW16 = ("video_id, trending_date, title, channelTitle, categoryId, publish_time, tags, views, likes, dislikes, "
          "comment_count, thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed, description")

WITH_ITEMS = _with(PAGE_ITEMS_CTE)

UNNEST_VIDEO_ITEMS_SQL = WITH_ITEMS + """
SELECT page_id, position, video_id, has_snippet, has_statistics, n_items FROM checked_items"""

CHECK_REQUIRED_FIELDS_SQL = WITH_ITEMS + """
SELECT page_id, position, reason IS NULL AS valid, reason FROM reasoned_items"""

STATUS_FLAGS_SQL = WITH_ITEMS + """
SELECT page_id, position, json_exists(item, '$.snippet.commentsDisabled') AS comments_disabled,
       json_exists(item, '$.snippet.ratingsDisabled') AS ratings_disabled, false AS video_error_or_removed
FROM checked_items WHERE has_snippet"""

CHART_TOP_N_SQL = WITH_ITEMS + """
SELECT page_id, position + 1 AS rank, video_id,
       CASE WHEN regexp_full_match(json_extract_string(item, '$.statistics.viewCount'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(item, '$.statistics.viewCount') AS BIGINT) END AS views
FROM checked_items WHERE position < 50"""

FILTER_REGIONS_SQL = f"""
SELECT page_id, {_region('path')} AS region, path,
       CAST(CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY' ELSE false END)
                 THEN json_array_length(body, '$.items') ELSE 0 END AS INTEGER) AS n_items
FROM chart_pages WHERE {_region('path')} IN ('CA', 'US')"""

PROJECT_VIDEO_FIELDS_SQL = _with(PAGE_ITEMS_CTE, PROJECTED_CTE) + f"SELECT page_id, position, {_RAW16} FROM projected"

_INGEST = _with(PAGE_ITEMS_CTE, PROJECTED_CTE) + f"""
, latest_paths AS (SELECT arg_max(page_id, (landed_at, page_id)) AS page_id FROM chart_pages GROUP BY path),
  error_pages AS (SELECT page_id FROM pages_parsed WHERE json_exists(doc, '$.error')),
  ingested AS (
    SELECT page_id, position, {_region('path')} AS region, {_RAW16}
    FROM projected
    WHERE position < 50 AND page_id IN (SELECT page_id FROM latest_paths)
      AND page_id NOT IN (SELECT page_id FROM error_pages))
"""

INGEST_CHART_PAGES_SQL = _INGEST + "SELECT * FROM ingested"

FORMAT_CSV_LINE_SQL = _INGEST + """
SELECT page_id, position, region,
       concat_ws(',', '"' || video_id || '"', '"' || trending_date || '"', '"' || title || '"',
                 '"' || channelTitle || '"', '"' || categoryId || '"', '"' || publish_time || '"',
                 '"' || tags || '"', '"' || views || '"', '"' || likes || '"', '"' || dislikes || '"',
                 '"' || comment_count || '"', '"' || thumbnail_link || '"', '"' || comments_disabled || '"',
                 '"' || ratings_disabled || '"', '"' || video_error_or_removed || '"', '"' || description || '"')
         AS line
FROM ingested"""

PAGE_QUALITY_REPORT_SQL = _with(PAGE_ITEMS_CTE) + f"""
, firsts AS (SELECT path, arg_min(page_id, (landed_at, page_id)) AS first_page FROM chart_pages GROUP BY path),
  per_page AS (
    SELECT p.page_id, {_region('p.path')} AS region, CAST(timezone('UTC', p.fetched_at) AS DATE) AS fetch_date,
           CAST(p.doc IS NULL AS INTEGER) AS invalid_json,
           CAST(p.doc IS NOT NULL AND json_exists(p.doc, '$.error') AS INTEGER) AS error_pages,
           CAST(p.doc IS NOT NULL AND NOT json_exists(p.doc, '$.error')
                AND (NOT json_exists(p.doc, '$.items') OR len(p.lst) = 0) AS INTEGER) AS empty_pages,
           COALESCE(len(p.lst), 0) AS items,
           greatest(COALESCE(len(p.lst), 0) - 50, 0) AS over_limit,
           CAST(p.page_id <> f.first_page AS INTEGER) AS relanded
    FROM page_lists p JOIN firsts f ON f.path = p.path),
  missing AS (SELECT page_id, COUNT(*) AS missing_required FROM reasoned_items WHERE reason IS NOT NULL GROUP BY 1)
SELECT region, fetch_date, COUNT(*) AS pages, SUM(invalid_json) AS invalid_json, SUM(error_pages) AS error_pages,
       SUM(empty_pages) AS empty_pages, SUM(items) AS items, SUM(over_limit) AS over_limit,
       CAST(COALESCE(SUM(m.missing_required), 0) AS BIGINT) AS missing_required, SUM(relanded) AS relanded
FROM per_page LEFT JOIN missing m USING (page_id) GROUP BY region, fetch_date"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH late AS (SELECT * FROM chart_pages WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000)
SELECT l.page_id, {_region('l.path')} AS region, l.fetched_at, l.landed_at,
       CAST(floor((epoch_us(l.landed_at) - epoch_us(l.fetched_at)) / 1000000) AS BIGINT) AS delay_seconds,
       (SELECT COUNT(*) FROM chart_pages o WHERE o.fetched_at > l.fetched_at AND o.landed_at < l.landed_at)
         AS newer_before
FROM late l"""

COUNTER_REGRESSIONS_SQL = WITH_ITEMS + """
, obs AS (SELECT video_id, page_id, position, fetched_at,
                 TRY_CAST(json_extract_string(item, '$.statistics.viewCount') AS BIGINT) AS views
          FROM checked_items
          WHERE video_id IS NOT NULL
            AND regexp_full_match(json_extract_string(item, '$.statistics.viewCount'), '[+-]?[0-9]+')),
  l AS (SELECT *, lag(fetched_at) OVER w AS prev_fetched_at, lag(views) OVER w AS prev_views FROM obs
        WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at, page_id, position))
SELECT video_id, page_id, position, fetched_at, views, prev_fetched_at, prev_views, prev_views - views AS decrease
FROM l WHERE views < prev_views"""

_CHARTS = _with(PAGE_ITEMS_CTE) + f"""
, winners AS (
    SELECT {_region('path')} AS region, CAST(timezone('UTC', fetched_at) AS DATE) AS chart_date,
           arg_max(page_id, (fetched_at, page_id)) AS page_id
    FROM page_lists WHERE {_region('path')} IS NOT NULL AND len(lst) > 0 GROUP BY ALL),
  charts AS (
    SELECT w.region, w.chart_date, i.video_id, CAST(MIN(i.position) + 1 AS INTEGER) AS rank
    FROM winners w JOIN checked_items i ON i.page_id = w.page_id
    WHERE i.position < 50 AND i.video_id IS NOT NULL GROUP BY ALL),
  dates AS (SELECT region, chart_date, lag(chart_date) OVER (PARTITION BY region ORDER BY chart_date) AS prev_date
            FROM winners)
"""

RANK_MOVEMENT_SQL = _CHARTS + """
SELECT c.region, c.chart_date, c.video_id, c.rank, d.prev_date, p.rank AS prev_rank,
       CAST(p.rank - c.rank AS INTEGER) AS movement
FROM charts c JOIN dates d USING (region, chart_date)
LEFT JOIN charts p ON p.region = c.region AND p.chart_date = d.prev_date AND p.video_id = c.video_id"""

CHART_POSITION_VOLATILITY_SQL = _CHARTS + """
, moves AS (
    SELECT c.region, c.video_id, c.rank, p.rank - c.rank AS movement
    FROM charts c JOIN dates d USING (region, chart_date)
    LEFT JOIN charts p ON p.region = c.region AND p.chart_date = d.prev_date AND p.video_id = c.video_id),
  m AS (
    SELECT region, video_id, COUNT(*) AS n, MIN(rank) AS best_rank, MAX(rank) AS worst_rank,
           SUM(CAST(rank AS BIGINT)) AS s1, SUM(CAST(rank AS BIGINT) * rank) AS s2,
           COUNT(movement) AS moves, SUM(abs(movement)) AS abs_sum
    FROM moves GROUP BY ALL)
SELECT region, video_id, CAST(n AS INTEGER) AS days_on_chart, best_rank, worst_rank,
       CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) AS mean_rank,
       sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE))) AS rank_stddev,
       CAST(moves AS INTEGER) AS moves,
       CASE WHEN moves > 0 THEN CAST(abs_sum AS DOUBLE) / CAST(moves AS DOUBLE) END AS mean_abs_movement
FROM m"""

CHART_ENTRIES_AND_EXITS_SQL = _CHARTS + """
, sizes AS (SELECT d.region, d.chart_date, COUNT(c.video_id) AS size
            FROM dates d LEFT JOIN charts c ON c.region = d.region AND c.chart_date = d.chart_date GROUP BY ALL),
  kept AS (SELECT d.region, d.chart_date, COUNT(p.video_id) AS retained
           FROM dates d LEFT JOIN charts c ON c.region = d.region AND c.chart_date = d.chart_date
           LEFT JOIN charts p ON p.region = d.region AND p.chart_date = d.prev_date AND p.video_id = c.video_id
           GROUP BY ALL)
SELECT d.region, d.chart_date, CAST(s.size AS INTEGER) AS size, d.prev_date,
       CAST(s.size - CASE WHEN d.prev_date IS NULL THEN 0 ELSE k.retained END AS INTEGER) AS entered,
       CAST(CASE WHEN d.prev_date IS NULL THEN 0 ELSE k.retained END AS INTEGER) AS retained,
       CAST(CASE WHEN d.prev_date IS NULL THEN 0 ELSE ps.size - k.retained END AS INTEGER) AS exited,
       CASE WHEN d.prev_date IS NOT NULL THEN k.retained / nullif(s.size + ps.size - k.retained, 0) END AS jaccard
FROM dates d JOIN sizes s USING (region, chart_date) JOIN kept k USING (region, chart_date)
LEFT JOIN sizes ps ON ps.region = d.region AND ps.chart_date = d.prev_date"""

# ---------------------------------------------------------------- notifications and documents

DECODED_EVENTS_CTE = """
ev AS (
  SELECT event_id, received_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.Records') = 'ARRAY' ELSE false END)
              THEN json_extract(body, '$.Records[*]') END AS lst
  FROM landing_events
),
records AS (
  SELECT event_id, CAST(unnest(range(len(lst))) AS INTEGER) AS record_index, received_at, unnest(lst) AS rec
  FROM ev WHERE lst IS NOT NULL
),
decoded AS (
  SELECT event_id, record_index, received_at, json_extract_string(rec, '$.s3.bucket.name') AS bucket,
         json_extract_string(rec, '$.s3.object.key') AS raw_key,
         TRY_CAST(json_extract(rec, '$.s3.object.size') AS BIGINT) AS size,
         json_extract_string(rec, '$.eventTime') AS event_time
  FROM records
),
keyed AS (
  SELECT *, CASE WHEN NOT contains(regexp_replace(raw_key, '(%[0-7][0-9A-Fa-f]|%[Cc][2-9A-Fa-f]%[89ABab][0-9A-Fa-f]'
                 || '|%[Dd][0-9A-Fa-f]%[89ABab][0-9A-Fa-f]|%[Ee]0%[ABab][0-9A-Fa-f]%[89ABab][0-9A-Fa-f]'
                 || '|%[Ee][1-9A-Ca-c]%[89ABab][0-9A-Fa-f]%[89ABab][0-9A-Fa-f]|%[Ee][Dd]%[89][0-9A-Fa-f]%[89ABab][0-9A-Fa-f]'
                 || '|%[Ee][EeFf]%[89ABab][0-9A-Fa-f]%[89ABab][0-9A-Fa-f]'
                 || '|%[Ff]0%[9ABab][0-9A-Fa-f]%[89ABab][0-9A-Fa-f]%[89ABab][0-9A-Fa-f]'
                 || '|%[Ff][1-3]%[89ABab][0-9A-Fa-f]%[89ABab][0-9A-Fa-f]%[89ABab][0-9A-Fa-f]'
                 || '|%[Ff]4%8[0-9A-Fa-f]%[89ABab][0-9A-Fa-f]%[89ABab][0-9A-Fa-f])+', '', 'g'), '%')
                 THEN url_decode(replace(raw_key, '+', ' ')) ELSE raw_key END AS key
  FROM decoded
)"""

DECODE_OBJECT_EVENTS_SQL = _with(DECODED_EVENTS_CTE) + """
SELECT event_id, record_index, received_at, bucket, raw_key, key, size, event_time FROM keyed"""

ROUTE_LANDING_EVENTS_SQL = _with(DECODED_EVENTS_CTE) + """
, known AS (SELECT path FROM chart_pages UNION SELECT file_path FROM trending_rows UNION SELECT path FROM category_docs)
SELECT key, CASE WHEN starts_with(key, 'landing/videos/') THEN 'chart_page'
                 WHEN starts_with(key, 'landing/categories/') THEN 'category_doc'
                 WHEN starts_with(key, 'raw/statistics/') THEN 'raw_csv' ELSE 'other' END AS target,
       COUNT(*) AS announcements, MIN(received_at) AS first_received,
       bool_or(key IN (SELECT path FROM known)) AS found
FROM keyed WHERE key IS NOT NULL GROUP BY key"""

STREAM_LANDING_EVENTS_SQL = _with(DECODED_EVENTS_CTE) + """
SELECT bucket, key, event_time, arg_min(event_id, (received_at, event_id)) AS first_event_id,
       MIN(received_at) AS first_received, COUNT(*) AS deliveries
FROM keyed GROUP BY bucket, key, event_time"""

INGEST_CATEGORY_DOCUMENTS_SQL = """
WITH d AS (
  SELECT CASE WHEN regexp_matches(path, '_category_details[.]json$')
              THEN regexp_extract(path, '([^/]*)_category_details[.]json$', 1) END AS region,
         doc_id, landed_at, body FROM category_docs),
  cur AS (SELECT region, arg_max(doc_id, (landed_at, doc_id)) AS doc_id FROM d GROUP BY region)
SELECT d.region, d.doc_id, d.landed_at, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid,
       CAST(CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY' ELSE false END)
                 THEN json_array_length(body, '$.items') ELSE 0 END AS INTEGER) AS n_items
FROM d JOIN cur USING (doc_id)"""

STREAM_DEDUPE_PAGES_SQL = """
SELECT arg_min(page_id, (landed_at, page_id)) AS page_id, path, arg_min(fetched_at, (landed_at, page_id)) AS fetched_at,
       MIN(landed_at) AS landed_at, COUNT(*) AS landings
FROM chart_pages GROUP BY path, body"""


# ---------------------------------------------------------------- jobs

BACKFILL_REGION_DAY_SQL = WITH_CLEANSED + """
SELECT * FROM cleansed WHERE region = 'US'
  AND trending_date = (SELECT MAX(trending_date) FROM cleansed WHERE region = 'US')"""

LOAD_CATEGORY_TABLE_SQL = _with(CATEGORIES_CTE) + """
, last_docs AS (SELECT region, arg_max(doc_id, (landed_at, doc_id)) AS doc_id FROM cat_docs GROUP BY region)
SELECT * FROM categories WHERE doc_id IN (SELECT doc_id FROM last_docs)"""

CURRENT_VIDEO_STATE_SQL = WITH_CLEANSED + """
, r AS (SELECT *, row_number() OVER (PARTITION BY region, video_id
                                     ORDER BY trending_date DESC NULLS LAST, file_modified_at DESC NULLS LAST,
                                              views DESC NULLS LAST) AS rn,
               MIN(trending_date) OVER (PARTITION BY region, video_id) AS first_seen,
               COUNT(DISTINCT file_path) OVER (PARTITION BY region, video_id) AS files
        FROM cleansed WHERE region IS NOT NULL AND video_id IS NOT NULL)
SELECT region, video_id, first_seen, trending_date AS last_seen, views AS last_views, files FROM r WHERE rn = 1"""

INCREMENTAL_INGEST_PAGES_SQL = _INGEST.replace(
    "arg_max(page_id, (landed_at, page_id)) AS page_id FROM chart_pages GROUP BY path",
    "arg_min(page_id, (landed_at, page_id)) AS page_id FROM chart_pages GROUP BY path") + "SELECT * FROM ingested"

DAILY_REFRESH_SQL = _with(PAGE_ITEMS_CTE, PROJECTED_CTE) + f"""
, latest_paths AS (SELECT arg_max(page_id, (landed_at, page_id)) AS page_id FROM chart_pages GROUP BY path),
  error_pages AS (SELECT page_id FROM pages_parsed WHERE json_exists(doc, '$.error')),
  all_raw AS (
    SELECT {_RAW16}, file_path, file_modified_at FROM trending_rows
    UNION ALL
    SELECT {_RAW16}, path AS file_path, landed_at AS file_modified_at FROM projected
    WHERE position < 50 AND page_id IN (SELECT page_id FROM latest_paths)
      AND page_id NOT IN (SELECT page_id FROM error_pages)),
""" + _cleansed_cte("all_raw") + "," + CATEGORIES_CTE + "," + DIMENSION_CTE + """
SELECT region, trending_date, COUNT(*) AS rows, COUNT(DISTINCT video_id) AS videos,
       CAST(COALESCE(SUM(views), 0) AS BIGINT) AS total_views
FROM enriched GROUP BY region, trending_date"""

TOP_VIDEOS_BY_VIEWS_SQL = WITH_CLEANSED + """
, d AS (SELECT * FROM (
          SELECT region, trending_date, video_id, views, title, channelTitle,
                 row_number() OVER (PARTITION BY region, trending_date, video_id
                                    ORDER BY file_modified_at DESC NULLS LAST, views DESC NULLS LAST) AS rn
          FROM cleansed WHERE region IS NOT NULL AND video_id IS NOT NULL AND trending_date IS NOT NULL)
        WHERE rn = 1),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region, trending_date
                                          ORDER BY views DESC NULLS LAST, video_id ASC) AS INTEGER) AS rank FROM d)
SELECT region, trending_date, rank, video_id, views, title, channelTitle FROM r WHERE rank <= 10"""

CHANNEL_CATEGORY_MIX_SQL = WITH_ENRICHED + """
, c AS (SELECT region, channelTitle, categoryid, COUNT(*) AS rows FROM enriched
        WHERE channelTitle IS NOT NULL GROUP BY ALL)
SELECT *, rows / SUM(rows) OVER (PARTITION BY region, channelTitle) AS share,
       COUNT(*) OVER (PARTITION BY region, channelTitle) AS categories
FROM c"""

RISING_TAGS_SQL = WITH_CLEANSED + f"""
, vt AS (SELECT DISTINCT region, CAST(date_trunc('week', trending_date) AS DATE) AS week_start, video_id,
                         unnest({_TAGS}) AS tag
         FROM cleansed WHERE region IS NOT NULL AND video_id IS NOT NULL AND trending_date IS NOT NULL),
  w AS (SELECT region, week_start, tag, COUNT(*) AS videos FROM vt GROUP BY ALL),
  g AS (SELECT w.*, COALESCE(p.videos, 0) AS prev_videos, w.videos - COALESCE(p.videos, 0) AS growth
        FROM w LEFT JOIN w p ON p.region = w.region AND p.tag = w.tag AND p.week_start = w.week_start - 7),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region, week_start
                                          ORDER BY growth DESC, videos DESC, tag ASC) AS INTEGER) AS rank FROM g)
SELECT region, week_start, rank, tag, videos, prev_videos, growth FROM r WHERE rank <= 5"""

# Counts every value of a key that is repeated within an object, so it holds for documents without repeated keys.
RESPONSE_FIELD_PROFILE_SQL = r"""
WITH docs AS (
    SELECT 'chart_page' AS source, row_number() OVER () AS doc, body, landed_at FROM chart_pages
    UNION ALL SELECT 'category_doc', row_number() OVER (), body, landed_at FROM category_docs),
objects AS (SELECT * FROM docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END),
nodes AS (
    SELECT source, doc, landed_at,
           replace(regexp_replace(substr(t.fullkey, 3), '\[[0-9]+\]', '[]', 'g'), '"', '') AS field,
           CASE WHEN t.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number' WHEN t.type = 'VARCHAR' THEN 'string'
                ELSE lower(t.type) END AS type
    FROM objects, json_tree(objects.body) t WHERE t.fullkey != '$')
SELECT source, field, type, count(*) AS occurrences, count(DISTINCT doc) AS documents,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM nodes GROUP BY ALL
"""
