"""Plain-SQL statements of the statistics, candidate and stand-in ranking jobs in
``encore.plans.rank``, over tables named as the inputs."""

from encore.plans.prepare_sql import CATALOG_PART, RATINGS_CTE

BASE_CTE = RATINGS_CTE + "," + CATALOG_PART + """,
stats AS (
  SELECT artist_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY artist_id
),
listeners AS (SELECT DISTINCT user_id FROM ratings),
raters AS (
  SELECT artist_id, min(user_id) AS lo, max(user_id) AS hi FROM ratings GROUP BY artist_id
),
candidates AS (
  SELECT l.user_id, r.artist_id FROM listeners l JOIN raters r ON NOT (r.lo = r.hi AND r.lo = l.user_id)
),
unrated AS (
  SELECT c.user_id, c.artist_id FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.user_id = c.user_id AND x.artist_id = c.artist_id)
),
eligible AS (
  SELECT c.artist_id, c.artist_name, s.n_ratings
  FROM catalog c JOIN stats s ON s.artist_id = c.artist_id WHERE s.n_ratings >= 25
)"""


def _stand_in(offset: str = "0") -> str:
    return (f"CAST(((31 * CAST(p.user_id AS BIGINT) + 17 * CAST(p.artist_id AS BIGINT) + {offset})"
            " % 1000) AS DOUBLE) / 100")


ARTIST_RATING_STATS_SQL = "WITH" + BASE_CTE + "\nSELECT * FROM stats"

ARTIST_POPULARITY_SQL = "WITH" + BASE_CTE + """
SELECT artist_id, n_ratings,
       CAST(row_number() OVER (ORDER BY n_ratings DESC, artist_id) AS INTEGER) AS rank
FROM stats"""

MIN_SUPPORT_ARTISTS_SQL = "WITH" + BASE_CTE + "\nSELECT * FROM stats WHERE n_ratings >= 25"

OTHER_USERS_RATINGS_SQL = "WITH" + BASE_CTE + "\nSELECT * FROM ratings WHERE user_id <> 0"

TAG_RATINGS_WITH_GENRE_SQL = "WITH" + BASE_CTE + """
SELECT user_id, artist_id, rating, CAST(1 AS INTEGER) AS genre FROM ratings"""

CANDIDATE_ARTISTS_SQL = "WITH" + BASE_CTE + "\nSELECT * FROM candidates"

UNRATED_CANDIDATES_SQL = "WITH" + BASE_CTE + "\nSELECT * FROM unrated"


def _injected(source: str) -> str:
    return "WITH" + BASE_CTE + f""",
scored AS (
  SELECT p.user_id, p.artist_id, e.artist_name, {_stand_in()} AS score, e.n_ratings
  FROM {source} p JOIN eligible e ON e.artist_id = p.artist_id
)
SELECT user_id, artist_id, artist_name, score, n_ratings, rank
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)
                     AS INTEGER) AS rank FROM scored)
WHERE rank <= 21"""


INJECTED_TOP_K_SQL = _injected("candidates")

INJECTED_TOP_K_UNRATED_SQL = _injected("unrated")

_FOUR_LISTS = "WITH" + BASE_CTE + f""",
lists AS (SELECT CAST(range AS INTEGER) AS list_no FROM range(4)),
scored AS (
  SELECT p.user_id, p.artist_id, l.list_no, {_stand_in('101 * l.list_no')} AS score
  FROM candidates p JOIN eligible e ON e.artist_id = p.artist_id CROSS JOIN lists l
),
top10 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, list_no
                                              ORDER BY score DESC, artist_id) AS r FROM scored)
  WHERE r <= 10
)"""

MERGE_TOP_K_SQL = _FOUR_LISTS + """
SELECT user_id, rank, artist_id, score, list_no
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id, list_no)
                     AS INTEGER) AS rank FROM top10)
WHERE rank <= 21"""

MERGE_TOP_K_DEDUPE_SQL = _FOUR_LISTS + """,
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, artist_id
                                              ORDER BY score DESC, list_no) AS b FROM top10)
  WHERE b = 1
)
SELECT user_id, rank, artist_id, score, list_no
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)
                     AS INTEGER) AS rank FROM best)
WHERE rank <= 21"""
