"""DuckDB statements of what the merge and refresh jobs return."""

from __future__ import annotations

from lectern.plans.content_sql import CONTENT_MODEL_BUILD_SQL
from lectern.plans.files_sql import _over
from lectern.plans.messages_sql import DECODED_CTE, render

__all__ = ["render"]

_NEW_CATALOG = """
new_catalog AS (
  SELECT TRY_CAST(f_element AS BIGINT) AS id, f_name AS title, regexp_replace(f_tags, '^"+|"+$', '', 'g') AS tags,
         received_at, message_id, body
  FROM flagged WHERE ok AND queue = 'element' AND NOT bad_catalog
)"""

_NEW_RATINGS = """
new_ratings AS (
  SELECT TRY_CAST(f_element AS BIGINT) AS book_id, TRY_CAST(f_user AS BIGINT) AS user_id,
         CASE WHEN regexp_matches(f_weight, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(f_weight AS DOUBLE) END AS rating,
         NULL::VARCHAR AS status
  FROM flagged WHERE ok AND queue = 'activities' AND NOT bad_rating
)"""

CATALOG_MESSAGE_MERGE_SQL = (
    "WITH " + DECODED_CTE + "," + _NEW_CATALOG
    + "\nSELECT id, title, tags FROM book_catalog UNION SELECT id, title, tags FROM new_catalog"
)

RATING_MESSAGE_MERGE_SQL = (
    "WITH " + DECODED_CTE + "," + _NEW_RATINGS
    + "\nSELECT book_id, user_id, rating, status FROM shelf_marks"
    + " UNION SELECT book_id, user_id, rating, status FROM new_ratings"
)

MESSAGE_DRAIN_RESTART_SQL = (
    "WITH " + DECODED_CTE + "," + _NEW_CATALOG + "," + _NEW_RATINGS
    + """
SELECT 'catalog' AS table_name, count(*) AS row_count FROM (
  SELECT id, title, tags FROM book_catalog UNION SELECT id, title, tags FROM new_catalog)
UNION ALL
SELECT 'ratings', count(*) FROM (
  SELECT book_id, user_id, rating, status FROM shelf_marks UNION SELECT book_id, user_id, rating, status FROM new_ratings)"""
)

# The merged catalog with its order: stored lines first, then messages by arrival.
MERGED_CATALOG_VIEW = (
    "WITH " + DECODED_CTE + "," + _NEW_CATALOG
    + """,
ordered AS (
  SELECT id, title, tags, 0 AS g, line_no AS t, false AS x, '' AS s, '' AS b FROM book_catalog
  UNION ALL
  SELECT id, title, tags, 1, coalesce(epoch_us(received_at), 9223372036854775807), message_id IS NULL,
         coalesce(message_id, ''), body
  FROM new_catalog
)
SELECT id, title, tags, row_number() OVER (ORDER BY k) AS line_no
FROM (SELECT id, title, tags, min((g, t, x, s, b)) AS k FROM ordered GROUP BY ALL)"""
)

CONTINUOUS_MODEL_REFRESH_SQL = _over(MERGED_CATALOG_VIEW, "book_catalog", CONTENT_MODEL_BUILD_SQL)
