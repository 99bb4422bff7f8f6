"""Reference SQL for the reports, in the DuckDB dialect.

Each constant states what one report returns, as plain SQL over the input
tables registered as views under their own names (``lake_posts``,
``detector_runs``, ``api_requests`` ...). The tests run these in DuckDB and
compare them with the Spark jobs of the same name. They use the same
default parameters as :mod:`chanlake.plans.jobs`.
"""

# ISO-8601 post time text to a timestamp with time zone; anything else null.
_TS = (
    "CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
    "THEN TRY_CAST(CASE WHEN regexp_matches({s}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {s} ELSE {s} || '+00:00' END AS TIMESTAMPTZ) END"
)


def _ts(expr: str) -> str:
    return _TS.format(s=expr)


def _day(expr: str) -> str:
    """UTC calendar day of a timestamp with time zone."""
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


RAW_MESSAGES_CTE = """raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_name, message_id ORDER BY lake_file, file_pos) AS rn
    FROM lake_posts) WHERE rn = 1)"""

STAGED_CTE = f"""stg AS (
  SELECT message_id, channel_name, channel_title, {_ts('message_date')} AS message_date, message_text,
         has_media, image_path, views AS view_count, forwards AS forward_count,
         CAST(length(message_text) AS INTEGER) AS message_length, image_path IS NOT NULL AS has_image
  FROM raw WHERE message_text IS NOT NULL)"""

WITH_STAGED = f"WITH {RAW_MESSAGES_CTE},\n{STAGED_CTE}"

DEDUP_MESSAGES_SQL = f"WITH {RAW_MESSAGES_CTE} SELECT * FROM raw"

DEDUP_MESSAGES_KEEP_LAST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_name, message_id ORDER BY lake_file DESC, file_pos DESC) AS rn
  FROM lake_posts) WHERE rn = 1"""

PARSE_MESSAGE_DATES_SQL = f"""
SELECT lake_file, file_pos, channel_name, message_id, message_date, {_ts('message_date')} AS post_time
FROM lake_posts"""

STG_MESSAGES_SQL = WITH_STAGED + "\nSELECT * FROM stg"

DIM_CHANNELS_SQL = WITH_STAGED + """
SELECT channel_name, md5(channel_name) AS channel_key, count(*) AS total_posts,
       avg(view_count)::DOUBLE AS avg_views
FROM stg GROUP BY channel_name"""

_CALENDAR = """date_day, CAST(strftime(date_day, '%Y%m%d') AS INTEGER) AS date_key,
       rpad(dayname(date_day), 9, ' ') AS day_name, CAST(isodow(date_day) AS INTEGER) AS day_of_week,
       CAST(weekofyear(date_day) AS INTEGER) AS week_of_year, CAST(month(date_day) AS INTEGER) AS month,
       CAST(quarter(date_day) AS INTEGER) AS quarter, CAST(year(date_day) AS INTEGER) AS year,
       isodow(date_day) IN (6, 7) AS is_weekend"""

DIM_DATES_SQL = WITH_STAGED + f"""
SELECT {_CALENDAR}
FROM (SELECT DISTINCT {_day('message_date')} AS date_day FROM stg WHERE message_date IS NOT NULL)"""

_FCT_CTE = f"""fct AS (
  SELECT message_id, md5(channel_name) AS channel_key,
         CAST(strftime({_day('message_date')}, '%Y%m%d') AS INTEGER) AS date_key,
         view_count, forward_count, message_length, has_image, has_media
  FROM stg)"""

FCT_MESSAGES_SQL = WITH_STAGED + f",\n{_FCT_CTE}\nSELECT * FROM fct"

_STAR_CTES = (
    WITH_STAGED
    + f""",
{_FCT_CTE},
dch AS (SELECT channel_name, md5(channel_name) AS channel_key FROM stg GROUP BY channel_name),
dd AS (SELECT {_CALENDAR}
       FROM (SELECT DISTINCT {_day('message_date')} AS date_day FROM stg WHERE message_date IS NOT NULL)),
star AS (
  SELECT dch.channel_name, f.message_id, f.channel_key, f.date_key, dd.date_day, dd.day_of_week, dd.is_weekend,
         f.view_count, f.forward_count, f.has_image
  FROM fct f JOIN dch ON f.channel_key = dch.channel_key JOIN dd ON f.date_key = dd.date_key)"""
)

STAR_JOIN_SQL = _STAR_CTES + "\nSELECT * FROM star"

CHANNEL_ACTIVITY_SQL = _STAR_CTES + """
SELECT date_day AS date, count(message_id) AS post_count, 'babyhub' AS channel_name
FROM star WHERE channel_name = 'babyhub' GROUP BY date_day ORDER BY date DESC"""

CHANNEL_ACTIVITY_ALL_SQL = _STAR_CTES + """
SELECT channel_name, date_day AS date, count(*) AS post_count FROM star GROUP BY channel_name, date_day"""

BATCH_ACTIVITY_REQUESTS_SQL = _STAR_CTES + """,
act AS (SELECT channel_name, date_day AS date, count(*) AS post_count FROM star GROUP BY channel_name, date_day)
SELECT r.request_id, a.date, a.post_count
FROM api_requests r JOIN act a ON r.channel_name = a.channel_name
WHERE r.endpoint = '/api/channels/activity'"""

# Detector runs: latest successful run per normalized image path.
_DETECTION_CTES = """runs AS (
  SELECT *, replace(image_path, '\\', '/') AS norm_path, coalesce(boxes, []) AS bx FROM detector_runs),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY norm_path ORDER BY run_at DESC, run_id DESC) AS rn
    FROM runs WHERE error IS NULL) WHERE rn = 1),
det AS (
  SELECT replace(string_split(norm_path, '/')[-1], '.jpg', '') AS message_id,
         CASE WHEN contains(norm_path, '/') THEN string_split(norm_path, '/')[-2] END AS channel_name,
         coalesce(bx[1].class_name, 'none') AS detected_class,
         coalesce(list_sum([b.confidence FOR b IN bx]) / nullif(len(bx), 0), 0.0)::DOUBLE AS confidence,
         CASE WHEN list_contains([b.class_name FOR b IN bx], 'person') AND list_contains([b.class_name FOR b IN bx], 'bottle') THEN 'promotional'
              WHEN (list_contains([b.class_name FOR b IN bx], 'bottle') OR list_contains([b.class_name FOR b IN bx], 'cup'))
                   AND NOT list_contains([b.class_name FOR b IN bx], 'person') THEN 'product_display'
              ELSE 'other' END AS image_category,
         array_to_string([b.class_name FOR b IN bx], ', ') AS all_classes,
         image_path
  FROM latest)"""

BUILD_RAW_DETECTIONS_SQL = f"WITH {_DETECTION_CTES}\nSELECT * FROM det"

_FCT_IMAGES_CTE = """fimg AS (
  SELECT d.message_id, md5(s.channel_name) AS channel_key,
         CAST(strftime(CAST(timezone('UTC', s.message_date) AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
         d.detected_class, d.confidence AS confidence_score, d.image_category
  FROM det d LEFT JOIN stg s ON CAST(s.message_id AS VARCHAR) = d.message_id)"""

FCT_IMAGE_DETECTIONS_SQL = WITH_STAGED + f",\n{_DETECTION_CTES},\n{_FCT_IMAGES_CTE}\nSELECT * FROM fimg"

FCT_IMAGE_DETECTIONS_BY_CHANNEL_SQL = WITH_STAGED + f""",
{_DETECTION_CTES}
SELECT d.image_path, d.message_id, md5(s.channel_name) AS channel_key,
       CAST(strftime(CAST(timezone('UTC', s.message_date) AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       d.detected_class, d.confidence AS confidence_score, d.image_category
FROM det d LEFT JOIN stg s ON CAST(s.message_id AS VARCHAR) = d.message_id AND s.channel_name = d.channel_name"""

VISUAL_CONTENT_STATS_SQL = WITH_STAGED + f""",
{_DETECTION_CTES},
{_FCT_IMAGES_CTE}
SELECT image_category, count(*) AS count FROM fimg GROUP BY image_category"""

PARSE_IMAGE_PATHS_SQL = """
SELECT run_id, replace(image_path, '\\', '/') AS norm_path,
       CASE WHEN contains(replace(image_path, '\\', '/'), '/') THEN string_split(replace(image_path, '\\', '/'), '/')[-2] END AS channel_name,
       replace(string_split(replace(image_path, '\\', '/'), '/')[-1], '.jpg', '') AS message_id
FROM detector_runs"""

SUMMARIZE_DETECTIONS_SQL = """
SELECT run_id, coalesce(bx[1].class_name, 'none') AS detected_class,
       coalesce(list_sum([b.confidence FOR b IN bx]) / nullif(len(bx), 0), 0.0)::DOUBLE AS confidence,
       CAST(len(bx) AS INTEGER) AS box_count, array_to_string([b.class_name FOR b IN bx], ', ') AS all_classes
FROM (SELECT run_id, coalesce(boxes, []) AS bx FROM detector_runs WHERE error IS NULL)"""

CLASSIFY_IMAGES_SQL = """
SELECT run_id, p AS has_person, b AS has_bottle, c AS has_cup,
       CASE WHEN p AND b THEN 'promotional' WHEN (b OR c) AND NOT p THEN 'product_display' ELSE 'other' END AS image_category
FROM (SELECT run_id,
             coalesce(list_contains([x.class_name FOR x IN boxes], 'person'), false) AS p,
             coalesce(list_contains([x.class_name FOR x IN boxes], 'bottle'), false) AS b,
             coalesce(list_contains([x.class_name FOR x IN boxes], 'cup'), false) AS c
      FROM detector_runs WHERE error IS NULL)"""

LATEST_DETECTION_PER_IMAGE_SQL = f"""
WITH {_DETECTION_CTES.split(',\ndet AS')[0]},
counts AS (SELECT norm_path, count(*) AS runs, count(error) AS failed_runs FROM runs GROUP BY norm_path)
SELECT c.norm_path AS image_path, c.runs, c.failed_runs, l.run_id, l.run_at, l.model_version,
       CAST(len(l.bx) AS INTEGER) AS box_count
FROM counts c LEFT JOIN latest l ON c.norm_path = l.norm_path"""

CATEGORY_CHANGES_BETWEEN_RUNS_SQL = """
WITH ok AS (
  SELECT replace(image_path, '\\', '/') AS image_path, run_id, run_at, model_version AS model,
         CASE WHEN list_contains(cn, 'person') AND list_contains(cn, 'bottle') THEN 'promotional'
              WHEN (list_contains(cn, 'bottle') OR list_contains(cn, 'cup')) AND NOT list_contains(cn, 'person') THEN 'product_display'
              ELSE 'other' END AS category
  FROM (SELECT *, [b.class_name FOR b IN coalesce(boxes, [])] AS cn FROM detector_runs WHERE error IS NULL)),
seq AS (
  SELECT *, lag(run_id) OVER w AS prev_run_id, lag(category) OVER w AS prev_category, lag(model) OVER w AS prev_model
  FROM ok WINDOW w AS (PARTITION BY image_path ORDER BY run_at, run_id))
SELECT image_path, prev_run_id, run_id, prev_category, category, prev_model, model
FROM seq WHERE prev_run_id IS NOT NULL AND prev_category <> category"""

DETECTION_CLASS_COUNTS_SQL = f"""
WITH {_DETECTION_CTES.split(',\ndet AS')[0]},
b AS (SELECT norm_path, unnest(bx, recursive := true) FROM latest)
SELECT class_name, count(*) AS boxes, count(DISTINCT norm_path) AS images, avg(confidence)::DOUBLE AS mean_confidence
FROM b GROUP BY class_name"""

VISUAL_CONTENT_BY_CHANNEL_SQL = f"""
WITH {_DETECTION_CTES}
SELECT channel_name, image_category, count(*) AS images FROM det GROUP BY channel_name, image_category"""

_DATED = f"dated AS (SELECT *, {_day('message_date')} AS date FROM stg WHERE message_date IS NOT NULL)"

CHANNEL_DAILY_ENGAGEMENT_SQL = WITH_STAGED + f""",
{_DATED}
SELECT channel_name, date, count(*) AS posts, count(*) FILTER (WHERE has_image) AS photo_posts,
       CAST(sum(view_count) AS BIGINT) AS total_views, CAST(sum(forward_count) AS BIGINT) AS total_forwards
FROM dated GROUP BY channel_name, date"""

WEEKDAY_ACTIVITY_SQL = WITH_STAGED + f""",
{_DATED}
SELECT channel_name, CAST(isodow(date) AS INTEGER) AS day_of_week, count(*) AS posts,
       avg(view_count)::DOUBLE AS avg_views, isodow(date) IN (6, 7) AS is_weekend
FROM dated GROUP BY channel_name, isodow(date)"""

MONTHLY_CHANNEL_SUMMARY_SQL = WITH_STAGED + f""",
{_DATED}
SELECT channel_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS posts,
       count(*) FILTER (WHERE has_image) AS photo_posts, avg(view_count)::DOUBLE AS avg_views,
       avg(message_length)::DOUBLE AS avg_length
FROM dated GROUP BY channel_name, year(date), month(date)"""

# Keyword pattern: '%' and '_' are wildcards; a backslash makes the next
# '%', '_' or backslash literal; other backslashes are dropped.
_SEARCH_PATTERN = "regexp_replace('%' || {k} || '%', '(\\\\[%_\\\\])|\\\\', '\\1', 'g')"

SEARCH_MESSAGES_SQL = f"""
WITH {RAW_MESSAGES_CTE},
m AS (SELECT message_id, channel_name, {_ts('message_date')} AS post_time, message_text
      FROM raw WHERE message_text IS NOT NULL
        AND lower(message_text) LIKE lower({_SEARCH_PATTERN.format(k="'vitamin'")}) ESCAPE '\\')
SELECT message_id, channel_name, {_day('post_time')} AS date, message_text
FROM m ORDER BY post_time DESC NULLS FIRST, channel_name, message_id LIMIT 50"""

BATCH_SEARCH_REQUESTS_SQL = f"""
WITH {RAW_MESSAGES_CTE},
t AS (SELECT message_id, channel_name, {_ts('message_date')} AS post_time, lower(message_text) AS lt
      FROM raw WHERE message_text IS NOT NULL),
r AS (SELECT request_id, keyword, lower({_SEARCH_PATTERN.format(k='keyword')}) AS pattern
      FROM api_requests WHERE endpoint = '/api/search/messages' AND keyword IS NOT NULL),
m AS (SELECT r.request_id, t.channel_name, t.message_id, t.post_time,
             row_number() OVER (PARTITION BY r.request_id
                                ORDER BY t.post_time DESC NULLS FIRST, t.channel_name, t.message_id) AS rank
      FROM r JOIN t ON t.lt LIKE r.pattern ESCAPE '\\')
SELECT request_id, CAST(rank AS INTEGER) AS rank, channel_name, message_id, {_day('post_time')} AS date
FROM m WHERE rank <= 50"""

SEARCH_HIT_RATE_SQL = f"""
WITH {RAW_MESSAGES_CTE},
k AS (SELECT keyword, count(*) AS requests, lower({_SEARCH_PATTERN.format(k='keyword')}) AS pattern
      FROM api_requests WHERE endpoint = '/api/search/messages' AND keyword IS NOT NULL GROUP BY keyword),
m AS (SELECT keyword, count(*) AS messages
      FROM k JOIN raw ON lower(message_text) LIKE pattern ESCAPE '\\' GROUP BY keyword)
SELECT keyword, requests, coalesce(messages, 0) AS messages, messages IS NOT NULL AS matched
FROM k LEFT JOIN m USING (keyword)"""

# -- text --------------------------------------------------------------------------

_TOKENS_CTE = """toks AS (
  SELECT channel_name, message_id, lake_file, file_pos, t.pos - 1 AS pos, t.token
  FROM raw, LATERAL (SELECT unnest(regexp_extract_all(lower(message_text), '[\\pL\\pN_]+')) AS token,
                            generate_subscripts(regexp_extract_all(lower(message_text), '[\\pL\\pN_]+'), 1) AS pos) t
  WHERE message_text IS NOT NULL)"""

TOKENIZE_SQL = f"WITH {RAW_MESSAGES_CTE},\n{_TOKENS_CTE}\nSELECT channel_name, message_id, CAST(pos AS INTEGER) AS pos, token FROM toks"

TOKEN_COUNTS_SQL = f"""WITH {RAW_MESSAGES_CTE},
{_TOKENS_CTE}
SELECT token, count(*) AS count, count(DISTINCT (channel_name, message_id)) AS messages
FROM toks WHERE length(token) >= 4 GROUP BY token"""

TOP_TOKENS_FULL_CORPUS_SQL = f"""WITH {RAW_MESSAGES_CTE},
{_TOKENS_CTE},
c AS (SELECT token, count(*) AS count, min((lake_file, file_pos, pos)) AS first_seen
      FROM toks WHERE length(token) >= 4 GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY count DESC, first_seen) AS INTEGER) AS rank, token, count
FROM c ORDER BY count DESC, first_seen LIMIT 10"""

SAMPLE_TEXTS_SQL = f"""WITH {RAW_MESSAGES_CTE}
SELECT CAST(row_number() OVER (ORDER BY lake_file, file_pos) AS INTEGER) AS seq, channel_name, message_id, message_text
FROM raw WHERE message_text IS NOT NULL ORDER BY lake_file, file_pos LIMIT 1000"""

TOP_TOKENS_SQL = f"""WITH {RAW_MESSAGES_CTE.replace('FROM lake_posts) WHERE rn = 1)', 'FROM lake_posts) WHERE rn = 1),')}
sample AS (SELECT * FROM raw0 WHERE message_text IS NOT NULL ORDER BY lake_file, file_pos LIMIT 1000),
{_TOKENS_CTE.replace('FROM raw,', 'FROM sample,')},
c AS (SELECT token, count(*) AS count, min((lake_file, file_pos, pos)) AS first_seen
      FROM toks WHERE length(token) >= 4 GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY count DESC, first_seen) AS INTEGER) AS rank, token, count
FROM c ORDER BY count DESC, first_seen LIMIT 10""".replace("WITH raw AS", "WITH raw0 AS")

TOP_TOKENS_PER_CHANNEL_SQL = f"""WITH {RAW_MESSAGES_CTE},
{_TOKENS_CTE},
c AS (SELECT channel_name, token, count(*) AS count, min((lake_file, file_pos, pos)) AS first_seen
      FROM toks WHERE length(token) >= 4 GROUP BY channel_name, token),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_name ORDER BY count DESC, first_seen) AS rank FROM c)
SELECT channel_name, CAST(rank AS INTEGER) AS rank, token, count FROM r WHERE rank <= 10"""

# -- checks --------------------------------------------------------------------------

CHECK_STG_MESSAGE_ID_UNIQUE_SQL = WITH_STAGED + """
SELECT message_id, count(*) AS occurrences FROM stg WHERE message_id IS NOT NULL
GROUP BY message_id HAVING count(*) > 1"""

CHECK_NEGATIVE_VIEWS_SQL = WITH_STAGED + "\nSELECT channel_name, message_id, view_count FROM stg WHERE view_count < 0"

CHECK_FUTURE_MESSAGES_SQL = WITH_STAGED + """
SELECT channel_name, message_id, message_date FROM stg WHERE message_date > TIMESTAMPTZ '2025-01-15 00:00:00+00:00'"""

CHECK_DETECTION_MESSAGE_ID_UNIQUE_SQL = WITH_STAGED + f""",
{_DETECTION_CTES},
{_FCT_IMAGES_CTE}
SELECT message_id, count(*) AS occurrences FROM fimg WHERE message_id IS NOT NULL
GROUP BY message_id HAVING count(*) > 1"""

QUALITY_REPORT_SQL = _STAR_CTES + f""",
{_DETECTION_CTES},
{_FCT_IMAGES_CTE},
dcf AS (SELECT channel_name, md5(channel_name) AS channel_key FROM stg GROUP BY channel_name),
checks AS (
  SELECT 'stg_messages' AS table_name, 'message_id' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT message_id FROM stg WHERE message_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_messages', 'message_id', 'not_null', (SELECT count(*) FROM stg WHERE message_id IS NULL)
  UNION ALL SELECT 'stg_messages', 'view_count', 'views_non_negative', (SELECT count(*) FROM stg WHERE view_count < 0)
  UNION ALL SELECT 'stg_messages', 'message_date', 'not_future',
                   (SELECT count(*) FROM stg WHERE message_date > TIMESTAMPTZ '2025-01-15 00:00:00+00:00')
  UNION ALL SELECT 'dim_channels', 'channel_key', 'unique',
                   (SELECT count(*) FROM (SELECT channel_key FROM dcf WHERE channel_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_channels', 'channel_key', 'not_null', (SELECT count(*) FROM dcf WHERE channel_key IS NULL)
  UNION ALL SELECT 'dim_channels', 'channel_name', 'not_null', (SELECT count(*) FROM dcf WHERE channel_name IS NULL)
  UNION ALL SELECT 'dim_dates', 'date_key', 'unique',
                   (SELECT count(*) FROM (SELECT date_key FROM dd WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_dates', 'date_key', 'not_null', (SELECT count(*) FROM dd WHERE date_key IS NULL)
  UNION ALL SELECT 'fct_messages', 'message_id', 'unique',
                   (SELECT count(*) FROM (SELECT message_id FROM fct WHERE message_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_messages', 'message_id', 'not_null', (SELECT count(*) FROM fct WHERE message_id IS NULL)
  UNION ALL SELECT 'fct_messages', 'channel_key', 'not_null', (SELECT count(*) FROM fct WHERE channel_key IS NULL)
  UNION ALL SELECT 'fct_messages', 'channel_key', 'relationship',
                   (SELECT count(*) FROM fct WHERE channel_key IS NOT NULL AND channel_key NOT IN (SELECT channel_key FROM dcf WHERE channel_key IS NOT NULL))
  UNION ALL SELECT 'fct_image_detections', 'message_id', 'not_null', (SELECT count(*) FROM fimg WHERE message_id IS NULL)
  UNION ALL SELECT 'fct_image_detections', 'message_id', 'unique',
                   (SELECT count(*) FROM (SELECT message_id FROM fimg WHERE message_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)))
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks"""

# -- ingest ----------------------------------------------------------------------------

_HANDLE = "regexp_replace({h}, '^@+|@+$', '', 'g')"

NORMALIZE_MESSAGES_SQL = f"""
SELECT id AS message_id, {_HANDLE.format(h='channel_username')} AS channel_name, channel_title,
       strftime(timezone('UTC', date), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS message_date,
       message AS message_text, has_photo AS has_media,
       CASE WHEN has_photo THEN 'data/raw/images/' || {_HANDLE.format(h='channel_username')} || '/' || CAST(id AS VARCHAR) || '.jpg' END AS image_path,
       coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards, fetched_at
FROM fetched_posts"""

_ACTIVE = f"active AS (SELECT DISTINCT {_HANDLE.format(h='channel_username')} AS channel_name FROM tracked_channels WHERE active)"

COLLECT_CHANNEL_POSTS_SQL = f"""
WITH {_ACTIVE},
f AS (SELECT *, {_HANDLE.format(h='channel_username')} AS cname, CAST(timezone('UTC', fetched_at) AS DATE) AS collection_day
      FROM fetched_posts),
one AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY collection_day, cname, id ORDER BY fetched_at DESC, views DESC NULLS LAST) AS rn
          FROM f WHERE cname IN (SELECT channel_name FROM active)) WHERE rn = 1),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY collection_day, cname ORDER BY id DESC) AS n FROM one) WHERE n <= 100)
SELECT collection_day, id AS message_id, cname AS channel_name, channel_title,
       strftime(timezone('UTC', date), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS message_date,
       message AS message_text, has_photo AS has_media,
       CASE WHEN has_photo THEN 'data/raw/images/' || cname || '/' || CAST(id AS VARCHAR) || '.jpg' END AS image_path,
       coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards
FROM top"""

LATEST_PER_CHANNEL_SQL = f"""
WITH {_ACTIVE},
f AS (SELECT *, {_HANDLE.format(h='channel_username')} AS cname FROM fetched_posts),
one AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY cname, id ORDER BY fetched_at DESC, views DESC NULLS LAST) AS rn
          FROM f WHERE cname IN (SELECT channel_name FROM active)) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY cname ORDER BY id DESC) AS rank FROM one)
SELECT cname AS channel_name, id AS message_id, CAST(rank AS INTEGER) AS rank, date, views, fetched_at FROM r WHERE rank <= 100"""

NEW_FETCHED_POSTS_SQL = f"""
WITH {RAW_MESSAGES_CTE},
f AS (SELECT {_HANDLE.format(h='channel_username')} AS channel_name, id AS message_id, fetched_at, date FROM fetched_posts)
SELECT channel_name, message_id, min(fetched_at) AS first_fetched_at, min(date) AS date
FROM f WHERE NOT EXISTS (SELECT 1 FROM raw WHERE raw.channel_name = f.channel_name AND raw.message_id = f.message_id)
GROUP BY channel_name, message_id"""

QUARANTINE_LAKE_RECORDS_SQL = f"""
SELECT lake_file, file_pos, channel_name, message_id, message_date, reason FROM (
  SELECT *, CASE WHEN channel_name IS NULL OR trim(channel_name) = '' THEN 'no_channel'
                 WHEN message_id IS NULL THEN 'no_id'
                 WHEN message_date IS NOT NULL AND ({_ts('message_date')}) IS NULL THEN 'bad_date'
                 WHEN message_date IS NULL THEN 'no_date'
                 WHEN views < 0 THEN 'negative_views' END AS reason
  FROM lake_posts) WHERE reason IS NOT NULL"""

# -- audits ------------------------------------------------------------------------------

MEDIA_PATH_MISMATCH_SQL = f"""
WITH {RAW_MESSAGES_CTE}
SELECT channel_name, message_id, has_media, image_path, reason FROM (
  SELECT *, CASE WHEN has_media AND image_path IS NULL THEN 'missing_path'
                 WHEN NOT has_media AND image_path IS NOT NULL THEN 'path_without_media'
                 WHEN NOT suffix(replace(image_path, '\\', '/'), '/' || channel_name || '/' || CAST(message_id AS VARCHAR) || '.jpg')
                 THEN 'foreign_path' END AS reason
  FROM raw) WHERE reason IS NOT NULL"""

_SEG = "string_split({p}, '/')"

READ_IMAGES_SQL = """
SELECT path, CASE WHEN contains(path, '/') THEN string_split(path, '/')[-2] END AS channel_name,
       regexp_replace(string_split(path, '/')[-1], '\\.jpg$', '') AS message_id, length, modificationTime
FROM image_store WHERE suffix(path, '.jpg')"""

PENDING_MEDIA_SQL = f"""
WITH {RAW_MESSAGES_CTE}
SELECT channel_name, message_id, image_path FROM raw r
WHERE has_media AND NOT EXISTS (
  SELECT 1 FROM image_store s
  WHERE string_split(s.path, '/')[-1] = CAST(r.message_id AS VARCHAR) || '.jpg'
    AND contains(s.path, '/') AND string_split(s.path, '/')[-2] = r.channel_name)"""

ORPHAN_IMAGES_SQL = f"""
WITH {RAW_MESSAGES_CTE},
f AS (SELECT path, CASE WHEN contains(path, '/') THEN string_split(path, '/')[-2] END AS channel_name,
             regexp_replace(string_split(path, '/')[-1], '\\.[^.]*$', '') AS message_id FROM image_store)
SELECT path, channel_name, message_id FROM f
WHERE NOT EXISTS (SELECT 1 FROM raw WHERE raw.channel_name = f.channel_name AND CAST(raw.message_id AS VARCHAR) = f.message_id)"""

SHARED_MESSAGE_IDS_SQL = WITH_STAGED + """
SELECT message_id, count(DISTINCT channel_name) AS channel_count FROM stg GROUP BY message_id HAVING count(DISTINCT channel_name) >= 2"""

RECOLLECTION_REPORT_SQL = """
SELECT channel_name, message_id, count(*) AS copies, count(DISTINCT lake_file) AS files,
       arg_min_null(views, (lake_file, file_pos)) AS first_views, arg_max_null(views, (lake_file, file_pos)) AS last_views,
       count(DISTINCT message_text) + max(CASE WHEN message_text IS NULL THEN 1 ELSE 0 END) >= 2 AS text_changed
FROM lake_posts GROUP BY channel_name, message_id HAVING count(*) >= 2"""

IMAGE_COVERAGE_BY_CHANNEL_SQL = f"""
WITH {RAW_MESSAGES_CTE},
p AS (SELECT channel_name, message_id, image_path FROM raw WHERE has_media)
SELECT channel_name, count(*) AS photo_posts, count(image_path) AS with_path,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM image_store s
                        WHERE suffix(s.path, '/' || p.channel_name || '/' || CAST(p.message_id AS VARCHAR) || '.jpg'))) AS stored,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM detector_runs d WHERE d.error IS NULL
                        AND suffix(replace(d.image_path, '\\', '/'), '/' || p.channel_name || '/' || CAST(p.message_id AS VARCHAR) || '.jpg'))) AS detected
FROM p GROUP BY channel_name"""

COLLECTION_LAG_SQL = f"""
WITH {RAW_MESSAGES_CTE},
l AS (SELECT channel_name,
             CAST(regexp_extract(lake_file, '(^|/)(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 2) AS DATE) - {_day(_ts('message_date'))} AS lag_days
      FROM raw WHERE ({_ts('message_date')}) IS NOT NULL)
SELECT channel_name, count(*) AS messages, count(*) FILTER (WHERE lag_days > 2) AS late_messages,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, avg(lag_days)::DOUBLE AS mean_lag_days
FROM l GROUP BY channel_name"""

CHANNEL_TITLES_SQL = """
SELECT channel_name, channel_title,
       min(CAST(regexp_extract(lake_file, '(^|/)(\\d{4}-\\d{2}-\\d{2})/', 2) AS DATE)) AS first_seen,
       max(CAST(regexp_extract(lake_file, '(^|/)(\\d{4}-\\d{2}-\\d{2})/', 2) AS DATE)) AS last_seen,
       count(*) AS records
FROM lake_posts GROUP BY channel_name, channel_title"""

API_REQUEST_VOLUME_SQL = """
WITH known AS (SELECT DISTINCT channel_name FROM lake_posts WHERE channel_name IS NOT NULL)
SELECT endpoint, CAST(timezone('UTC', requested_at) AS DATE) AS date, count(*) AS requests,
       count(*) FILTER (WHERE CASE WHEN endpoint = '/api/channels/activity' THEN channel_name IN (SELECT channel_name FROM known)
                                   WHEN endpoint = '/api/search/messages' THEN keyword IS NOT NULL
                                   ELSE true END) AS answerable
FROM api_requests GROUP BY endpoint, CAST(timezone('UTC', requested_at) AS DATE)"""

# -- streams: the final state equals a batch computation --------------------------

STREAM_CHANNEL_ACTIVITY_SQL = WITH_STAGED + f"""
SELECT channel_name, {_day('message_date')} AS date, count(*) AS post_count
FROM stg WHERE message_date IS NOT NULL GROUP BY channel_name, {_day('message_date')}"""

STREAM_TOKEN_COUNTS_SQL = f"""WITH {RAW_MESSAGES_CTE},
{_TOKENS_CTE}
SELECT token, count(*) AS count FROM toks WHERE length(token) >= 4 GROUP BY token"""

STREAM_VISUAL_CONTENT_STATS_SQL = f"""
WITH {_DETECTION_CTES}
SELECT image_category, count(*) AS images FROM det GROUP BY image_category"""

DETECTION_CATEGORIES_BY_MODEL_SQL = """
SELECT model_version,
       CASE WHEN list_contains(cn, 'person') AND list_contains(cn, 'bottle') THEN 'promotional'
            WHEN (list_contains(cn, 'bottle') OR list_contains(cn, 'cup')) AND NOT list_contains(cn, 'person') THEN 'product_display'
            ELSE 'other' END AS image_category,
       count(*) AS runs, count(DISTINCT replace(image_path, '\\', '/')) AS images
FROM (SELECT *, [b.class_name FOR b IN coalesce(boxes, [])] AS cn FROM detector_runs WHERE error IS NULL)
GROUP BY 1, 2"""

TRENDING_TOKENS_SQL = f"""WITH {RAW_MESSAGES_CTE},
posted AS (SELECT message_text, {_day(_ts('message_date'))} AS day FROM raw),
toks AS (SELECT CAST(date_trunc('week', day) AS DATE) AS week_start,
                unnest(regexp_extract_all(lower(message_text), '[\\pL\\pN_]+')) AS token
         FROM posted WHERE day IS NOT NULL),
c AS (SELECT week_start, token, count(*) AS count FROM toks WHERE length(token) >= 4 GROUP BY ALL),
g AS (SELECT c.*, coalesce(before.count, 0) AS previous
      FROM c LEFT JOIN c AS before ON before.token = c.token AND before.week_start = c.week_start - 7)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start
                                           ORDER BY count - previous DESC, count DESC, token) AS INTEGER) AS rank,
       token, count, previous
FROM g WHERE count > previous QUALIFY rank <= 10"""

ENGAGEMENT_BY_IMAGE_CATEGORY_SQL = f"""{WITH_STAGED},
shown AS (SELECT DISTINCT channel_name, message_id, image_category FROM ({BUILD_RAW_DETECTIONS_SQL}))
SELECT stg.channel_name, image_category, count(*) AS posts,
       avg(view_count)::DOUBLE AS avg_views, avg(forward_count)::DOUBLE AS avg_forwards
FROM stg LEFT JOIN shown ON shown.channel_name = stg.channel_name
                        AND shown.message_id = CAST(stg.message_id AS VARCHAR)
GROUP BY stg.channel_name, image_category"""
