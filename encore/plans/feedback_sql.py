"""Plain-SQL statements of the feedback and upload jobs in ``encore.plans.feedback``,
over tables named as the inputs."""

from encore.plans.prepare_sql import CATALOG_PART, RATINGS_CTE

# Unicode White_Space characters, as an RE2 character class.
WHITE_SPACE_RE2 = (r"[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                   r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

FEEDBACK_CTE = RATINGS_CTE + "," + CATALOG_PART + """,
clicks AS (
  SELECT DISTINCT event_id, user_sha1, session_id, artist_name,
         CAST(CASE action WHEN 'like' THEN 8 ELSE 2 END AS DOUBLE) AS rating
  FROM listen_events WHERE action IN ('like', 'dislike')
),
names AS (SELECT artist_name, min(artist_id) AS artist_id FROM catalog GROUP BY artist_name),
resolved AS (
  SELECT c.event_id, u.user_id, c.session_id, n.artist_id, c.rating
  FROM clicks c JOIN names n ON n.artist_name = c.artist_name JOIN users u ON u.user_sha1 = c.user_sha1
)"""

FEEDBACK_TO_RATING_SQL = "WITH" + FEEDBACK_CTE + "\nSELECT * FROM clicks"

RESOLVE_ARTIST_ID_SQL = "WITH" + FEEDBACK_CTE + "\nSELECT * FROM resolved"

FEEDBACK_REJECTS_SQL = "WITH" + FEEDBACK_CTE + """
SELECT c.event_id, c.user_sha1, c.artist_name,
       CASE WHEN n.artist_id IS NULL THEN 'unknown_artist' ELSE 'unknown_user' END AS reason
FROM clicks c
LEFT JOIN names n ON n.artist_name = c.artist_name
LEFT JOIN users u ON u.user_sha1 = c.user_sha1
WHERE n.artist_id IS NULL OR u.user_id IS NULL"""

APPEND_FEEDBACK_LOG_SQL = "WITH" + FEEDBACK_CTE + """
SELECT event_id, user_id, artist_id, rating FROM resolved"""

SCAN_FEEDBACK_LOGS_SQL = "WITH" + FEEDBACK_CTE + """
SELECT user_id, artist_id, rating FROM resolved"""

APPEND_RATINGS_SQL = "WITH" + FEEDBACK_CTE + """
SELECT user_id, artist_id, rating FROM ratings
UNION ALL
SELECT user_id, artist_id, rating FROM resolved"""

UPSERT_RATINGS_SQL = "WITH" + FEEDBACK_CTE + """
SELECT user_id, artist_id, arg_max(rating, event_id) AS rating, max(event_id) AS last_event_id
FROM resolved GROUP BY user_id, artist_id"""

WEEKLY_CHARTS_SQL = "WITH" + FEEDBACK_CTE + """,
likes AS (
  SELECT DISTINCT CAST(date_trunc('week', e.event_ts) AS DATE) AS week_start, r.artist_id, r.user_id
  FROM resolved r JOIN listen_events e ON e.event_id = r.event_id WHERE r.rating = 8
),
counted AS (SELECT week_start, artist_id, count(*) AS n_listeners FROM likes GROUP BY ALL),
charts AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY n_listeners DESC, artist_id) AS INTEGER) AS rank
  FROM counted
)
SELECT c.week_start, c.artist_id, k.artist_name, c.n_listeners, c.rank, b.rank AS previous_rank
FROM charts c JOIN catalog k ON k.artist_id = c.artist_id
LEFT JOIN charts b ON b.artist_id = c.artist_id AND b.week_start = c.week_start - 7"""

PLAYLIST_SLOTS_SQL = """
WITH clicks AS (
  SELECT DISTINCT event_id, user_sha1, session_id FROM listen_events
  WHERE action IN ('like', 'dislike')
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_sha1, session_id ORDER BY event_id) AS n FROM clicks
)
SELECT event_id, user_sha1, session_id, n, (n - 1) // 20 AS list_no,
       CAST((n - 1) % 20 AS INTEGER) AS slot
FROM numbered"""

UPLOAD_LINES_CTE = f"""
split_posts AS (
  SELECT post_id, user_sha1,
         string_split(regexp_replace(body, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g'),
                      chr(10)) AS parts
  FROM rating_posts
),
lines AS (
  SELECT post_id, user_sha1, CAST(unnest(range(1, len(parts) + 1)) AS INTEGER) AS line_no,
         unnest(parts) AS line
  FROM split_posts
),
fields AS (
  SELECT *,
    regexp_replace(string_split(line, ',')[1], '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g') AS f1,
    regexp_replace(string_split(line, ',')[2], '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g') AS f2
  FROM lines
  WHERE regexp_replace(line, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g') <> ''
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS artist_id,
    CASE WHEN regexp_full_match(f2, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f2 AS DOUBLE) END AS rating
  FROM fields
  WHERE coalesce(f1, '') <> '' AND coalesce(f2, '') <> ''
)"""

PARSE_RATING_POSTS_SQL = "WITH" + UPLOAD_LINES_CTE + """
SELECT post_id, line_no, user_sha1, artist_id, rating FROM typed
WHERE artist_id IS NOT NULL AND coalesce(isfinite(rating), false)"""

RATING_POST_REJECTS_SQL = "WITH" + UPLOAD_LINES_CTE + """
SELECT post_id, line_no, line FROM typed
WHERE NOT (artist_id IS NOT NULL AND coalesce(isfinite(rating), false))"""

STATS_WITH_FEEDBACK_SQL = "WITH" + FEEDBACK_CTE + """,
combined AS (
  SELECT user_id, artist_id, rating FROM ratings
  UNION ALL
  SELECT user_id, artist_id, rating FROM resolved
)
SELECT artist_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM combined GROUP BY artist_id"""
