"""Plain-SQL statements of the catalog-side jobs in ``encore.plans.catalog``, over
tables named as the inputs."""

from encore.plans.prepare_sql import ARTIST_CATALOG_SQL, ARTISTS_CTE, PREPARE_RATINGS_SQL, SCALED_CTE, USERS_CTE

RESOLVE_TRACK_SQL = "WITH" + ARTISTS_CTE + """,
top AS (
  SELECT artist_mbid, track_id
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_mbid ORDER BY position, track_id) AS r
        FROM top_tracks WHERE country = 'US')
  WHERE r = 1
),
first_album AS (
  SELECT artist_mbid, album_id
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_mbid ORDER BY position, album_id) AS r
        FROM artist_albums)
  WHERE r = 1
),
first_track AS (
  SELECT album_id, track_id
  FROM (SELECT *, row_number() OVER (PARTITION BY album_id ORDER BY position, track_id) AS r
        FROM album_tracks)
  WHERE r = 1
)
SELECT a.artist_id, a.artist_mbid, coalesce(t.track_id, f.track_id) AS track_id,
       CASE WHEN t.track_id IS NOT NULL THEN 'top' WHEN f.track_id IS NOT NULL THEN 'album' END AS source
FROM artists a
LEFT JOIN top t ON t.artist_mbid = a.artist_mbid
LEFT JOIN first_album b ON b.artist_mbid = a.artist_mbid
LEFT JOIN first_track f ON f.album_id = b.album_id
WHERE a.artist_mbid IS NOT NULL"""

PSEUDONYMIZE_ACCOUNTS_SQL = "SELECT account_id, sha1(email) AS user_sha1 FROM accounts"

LINK_ACCOUNTS_TO_LISTENERS_SQL = "WITH" + USERS_CTE + """,
lines AS (SELECT user_sha1, count(*) AS n_lines FROM play_log GROUP BY user_sha1)
SELECT a.account_id, sha1(a.email) AS user_sha1, u.user_id,
       CASE WHEN u.user_id IS NULL THEN 0 ELSE coalesce(l.n_lines, 0) END AS n_lines
FROM accounts a
LEFT JOIN users u ON u.user_sha1 = sha1(a.email)
LEFT JOIN lines l ON l.user_sha1 = sha1(a.email)"""

ARTIST_POPULARITY_BY_COUNTRY_SQL = "WITH" + SCALED_CTE + """,
markets AS (
  SELECT u.user_id, a.country
  FROM (SELECT sha1(email) AS user_sha1, country, row_number() OVER (
          PARTITION BY email ORDER BY signup_ts DESC NULLS LAST, account_id DESC NULLS LAST) AS r
        FROM accounts WHERE country IS NOT NULL) a
  JOIN users u ON u.user_sha1 = a.user_sha1
  WHERE a.r = 1
),
totals AS (
  SELECT country, artist_id, sum(plays) AS n_plays, count(rating) AS n_ratings
  FROM scaled JOIN markets USING (user_id) WHERE plays >= 0 GROUP BY country, artist_id
)
SELECT country, artist_id, CAST(n_plays AS DECIMAL(38, 0)) AS n_plays, n_ratings,
       CAST(row_number() OVER (PARTITION BY country ORDER BY n_ratings DESC, artist_id) AS INTEGER) AS rank
FROM totals"""

EXPORT_RATINGS_CSV_SQL = PREPARE_RATINGS_SQL

EXPORT_CATALOG_CSV_SQL = ARTIST_CATALOG_SQL

LOAD_CATALOG_SQL = ARTIST_CATALOG_SQL
