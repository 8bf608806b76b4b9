"""Plain-SQL statements of the preparation jobs, over tables named as the inputs.

Each constant states in plain SQL what the matching job in
``encore.plans.prepare`` returns; the tests run it in DuckDB and compare.
"""

USERS_CTE = """
users AS (
  SELECT user_sha1, CAST(row_number() OVER (ORDER BY first_line_no) - 1 AS INTEGER) AS user_id,
         first_line_no
  FROM (SELECT user_sha1, min(line_no) AS first_line_no FROM play_log GROUP BY user_sha1)
)"""

ARTISTS_CTE = """
artists AS (
  SELECT artist_mbid, CAST(row_number() OVER (ORDER BY first_line_no) - 1 AS INTEGER) AS artist_id,
         first_line_no
  FROM (SELECT NULLIF(artist_mbid, '') AS artist_mbid, min(line_no) AS first_line_no
        FROM play_log GROUP BY 1)
)"""

ENCODED_CTE = USERS_CTE + "," + ARTISTS_CTE + """,
encoded AS (
  SELECT p.line_no, u.user_id, a.artist_id, p.artist_name, p.plays
  FROM play_log p
  JOIN users u ON u.user_sha1 = p.user_sha1
  JOIN artists a ON a.artist_mbid IS NOT DISTINCT FROM NULLIF(p.artist_mbid, '')
)"""

RUN_HEAD_BASELINE_CTE = """
marked AS (
  SELECT *, lag(user_id) OVER (ORDER BY line_no) AS prev_user FROM encoded
),
heads AS (
  SELECT user_id, line_no, plays FROM marked WHERE prev_user IS NULL OR prev_user <> user_id
),
baselines AS (
  SELECT user_id, plays AS baseline
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM heads)
  WHERE rn = 1
)"""

MAX_BASELINE_CTE = """
baselines AS (SELECT user_id, max(plays) AS baseline FROM encoded GROUP BY user_id)"""

SCALED_SELECT = """
SELECT e.line_no, e.user_id, e.artist_id, e.artist_name, e.plays,
       CASE WHEN e.plays IS NULL OR b.baseline IS NULL OR b.baseline = 0 THEN NULL
            ELSE round_even(CAST(e.plays AS DOUBLE) * 1000 / CAST(b.baseline AS DOUBLE), 0) / 100
       END AS rating
FROM encoded e LEFT JOIN baselines b ON b.user_id = e.user_id"""

SCALED_CTE = ENCODED_CTE + "," + RUN_HEAD_BASELINE_CTE + """,
scaled AS (""" + SCALED_SELECT + """
)"""

RATINGS_CTE = SCALED_CTE + """,
ratings AS (
  SELECT user_id, artist_id, rating FROM scaled WHERE rating IS NOT NULL AND isfinite(rating)
)"""

CATALOG_PART = """
catalog AS (
  SELECT artist_id, artist_name
  FROM (SELECT artist_id, artist_name,
               row_number() OVER (PARTITION BY artist_id ORDER BY line_no DESC) AS rn
        FROM encoded WHERE artist_name <> '')
  WHERE rn = 1
)"""

CATALOG_CTE = ENCODED_CTE + "," + CATALOG_PART

PLAY_LOG_REJECTS_SQL = """
SELECT line_no, user_sha1, artist_mbid, artist_name, plays,
       CASE WHEN NOT coalesce(regexp_full_match(user_sha1, '[0-9a-f]{40}'), false) THEN 'bad_user'
            WHEN plays IS NULL THEN 'missing_plays'
            ELSE 'negative_plays' END AS reason
FROM play_log
WHERE NOT coalesce(regexp_full_match(user_sha1, '[0-9a-f]{40}'), false)
   OR plays IS NULL OR plays < 0
"""

INGEST_PLAY_LOG_SQL = """
SELECT line_no, user_sha1, artist_mbid, artist_name, plays
FROM play_log
WHERE coalesce(regexp_full_match(user_sha1, '[0-9a-f]{40}'), false)
  AND plays IS NOT NULL AND plays >= 0
"""

USER_DICTIONARY_SQL = "WITH" + USERS_CTE + "\nSELECT * FROM users"

ARTIST_DICTIONARY_SQL = "WITH" + ARTISTS_CTE + "\nSELECT * FROM artists"

ENCODE_PLAYS_SQL = "WITH" + ENCODED_CTE + "\nSELECT * FROM encoded"

SCALED_PLAYS_SQL = "WITH" + ENCODED_CTE + "," + RUN_HEAD_BASELINE_CTE + SCALED_SELECT

SCALED_PLAYS_MAX_SQL = "WITH" + ENCODED_CTE + "," + MAX_BASELINE_CTE + SCALED_SELECT

PREPARE_RATINGS_SQL = "WITH" + RATINGS_CTE + "\nSELECT * FROM ratings"

ARTIST_CATALOG_SQL = "WITH" + CATALOG_CTE + "\nSELECT * FROM catalog"

CATALOG_NAME_CONFLICTS_SQL = "WITH" + CATALOG_CTE + """
SELECT e.artist_id, a.artist_mbid, count(DISTINCT e.artist_name) AS n_names,
       count(*) AS n_lines, c.artist_name AS chosen_name
FROM encoded e
JOIN artists a ON a.artist_id = e.artist_id
LEFT JOIN catalog c ON c.artist_id = e.artist_id
GROUP BY e.artist_id, a.artist_mbid, c.artist_name
HAVING count(DISTINCT e.artist_name) >= 2
"""
