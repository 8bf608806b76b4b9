"""Plain-SQL statements of the keyword jobs in ``encore.plans.keywords`` whose
results plain SQL can state (folding needs Unicode NFKD, which DuckDB
lacks, so the folded jobs are checked against Python instead)."""

from encore.plans.feedback_sql import WHITE_SPACE_RE2
from encore.plans.prepare_sql import CATALOG_PART, RATINGS_CTE

KEYWORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '{WHITE_SPACE_RE2}+')) AS word FROM tag_lines)
WHERE word <> ''
GROUP BY word"""

FAVORITE_KEYWORDS_SQL = "WITH" + RATINGS_CTE + "," + CATALOG_PART + f""",
favourite_names AS (
  SELECT r.user_id, c.artist_name FROM ratings r JOIN catalog c ON c.artist_id = r.artist_id
  WHERE r.rating >= 8
)
SELECT user_id, word, count(*) AS n
FROM (SELECT user_id, unnest(regexp_split_to_array(artist_name, '{WHITE_SPACE_RE2}+')) AS word
      FROM favourite_names)
WHERE word <> ''
GROUP BY user_id, word"""

SCAN_TAG_TEXT_SQL = "SELECT text AS value FROM tag_lines"
