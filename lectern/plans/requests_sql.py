"""DuckDB statements of what the request jobs return."""

from __future__ import annotations

from lectern.plans.content_sql import WEIGHTS_CTE, render
from lectern.plans.ratings_sql import MATRIX_CTE

__all__ = ["render"]

# Typed request fields: trimmed text that is an optional sign and ASCII digits.
PARSED_CTE = """
parsed AS (
  SELECT request_id, endpoint, requested_at,
         CASE WHEN regexp_matches(regexp_replace(book_id, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(book_id, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS book_id,
         CASE WHEN regexp_matches(regexp_replace(num_recs, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(num_recs, '^\\s+|\\s+$', '', 'g') AS INT) END AS num_recs
  FROM rec_requests
)"""

CONTENT_MODEL_CTE = WEIGHTS_CTE + """,
allpairs AS (
  SELECT a.id AS book_id, b.id AS rec_id, coalesce(s.score, 0.0) AS score
  FROM clean a JOIN clean b ON a.id <> b.id
  LEFT JOIN scores s ON s.book_id = a.id AND s.rec_id = b.id
),
content_model AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, rec_id) AS rank FROM allpairs
  ) WHERE rank <= 98
)"""

KNN_MODEL_CTE = MATRIX_CTE + """,
mbooks AS (SELECT DISTINCT book_id FROM matrix),
kpairs AS (
  SELECT a.book_id, b.book_id AS rec_id, coalesce(d.distance, 1.0) AS distance
  FROM mbooks a JOIN mbooks b ON a.book_id <> b.book_id
  LEFT JOIN distances d ON d.book_id = a.book_id AND d.rec_id = b.book_id
),
knn_model AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(distance, 6), rec_id) AS rank FROM kpairs
  ) WHERE rank <= 9
)"""

CONTENT_ANSWERS_CTE = """
creq AS (
  SELECT p.request_id, p.book_id, p.num_recs,
         p.book_id IS NOT NULL AND p.num_recs IS NOT NULL AND p.book_id IN (SELECT id FROM clean) AS ok
  FROM parsed p WHERE endpoint = 'content_filter'
),
content_answers AS (
  SELECT r.request_id, r.ok,
         CASE WHEN r.ok THEN coalesce(len(l.recs), 0) END::INT AS count,
         CASE WHEN r.ok THEN coalesce(l.recs, []) END AS recs
  FROM creq r
  LEFT JOIN (
    SELECT r.request_id,
           list({'id': m.rec_id, 'title': c.title, 'score': m.score} ORDER BY m.rank) AS recs
    FROM creq r JOIN content_model m ON m.book_id = r.book_id AND m.rank <= r.num_recs
    LEFT JOIN clean c ON c.id = m.rec_id
    WHERE r.ok
    GROUP BY r.request_id
  ) l USING (request_id)
)"""

KNN_ANSWERS_CTE = """
kreq AS (
  SELECT p.request_id, p.book_id, p.num_recs,
         p.book_id IS NOT NULL AND p.num_recs IS NOT NULL AND p.book_id IN (SELECT book_id FROM mbooks) AS ok
  FROM parsed p WHERE endpoint = 'knn_recommender'
),
knn_answers AS (
  SELECT r.request_id, r.ok,
         CASE WHEN r.ok THEN coalesce(len(l.recs), 0) END::INT AS count,
         CASE WHEN r.ok THEN coalesce(l.recs, []) END AS recs
  FROM kreq r
  LEFT JOIN (
    SELECT r.request_id, list({'id': m.rec_id, 'distance': m.distance} ORDER BY m.rank) AS recs
    FROM kreq r JOIN knn_model m ON m.book_id = r.book_id AND m.rank <= r.num_recs
    WHERE r.ok
    GROUP BY r.request_id
  ) l USING (request_id)
)"""

CONTENT_RECOMMEND_REQUESTS_SQL = (
    "WITH " + CONTENT_MODEL_CTE + "," + PARSED_CTE + "," + CONTENT_ANSWERS_CTE
    + "\nSELECT request_id, ok, count, recs FROM content_answers"
)

KNN_RECOMMEND_REQUESTS_SQL = (
    "WITH " + KNN_MODEL_CTE + "," + PARSED_CTE + "," + KNN_ANSWERS_CTE
    + "\nSELECT request_id, ok, count, recs FROM knn_answers"
)

REQUEST_VALIDATION_SQL = (
    "WITH " + WEIGHTS_CTE + "," + MATRIX_CTE.lstrip().replace("rated AS", "rated AS", 1) + "," + PARSED_CTE
    + """
SELECT request_id, endpoint, book_id, num_recs, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN least(greatest(num_recs, 0),
            CASE WHEN endpoint = 'content_filter' THEN 98 ELSE 9 END) END::INT AS effective_recs
FROM (
  SELECT *,
         CASE WHEN book_id IS NULL THEN 'bad_book_id'
              WHEN num_recs IS NULL THEN 'bad_num_recs'
              WHEN endpoint IS NULL OR endpoint NOT IN ('content_filter', 'knn_recommender') THEN 'unknown_endpoint'
              WHEN endpoint = 'content_filter' AND book_id NOT IN (SELECT id FROM clean) THEN 'unknown_book'
              WHEN endpoint = 'knn_recommender' AND book_id NOT IN (SELECT book_id FROM matrix) THEN 'unknown_book'
         END AS reason
  FROM parsed
)"""
)

TOP_REQUESTED_BOOKS_SQL = (
    "WITH " + PARSED_CTE
    + """
SELECT endpoint, rank::INT AS rank, book_id, requests FROM (
  SELECT endpoint, book_id, count(*) AS requests,
         row_number() OVER (PARTITION BY endpoint ORDER BY count(*) DESC, book_id) AS rank
  FROM parsed WHERE book_id IS NOT NULL GROUP BY endpoint, book_id
) WHERE rank <= 10"""
)

REQUEST_OUTCOMES_DAILY_SQL = (
    "WITH " + CONTENT_MODEL_CTE + "," + KNN_MODEL_CTE.lstrip() + "," + PARSED_CTE + "," + CONTENT_ANSWERS_CTE
    + "," + KNN_ANSWERS_CTE
    + """,
answers AS (
  SELECT request_id, ok, count FROM content_answers
  UNION ALL SELECT request_id, ok, count FROM knn_answers
)
SELECT CAST(timezone('UTC', q.requested_at) AS DATE) AS day, q.endpoint, count(*) AS requests,
       count(*) FILTER (WHERE NOT a.ok) AS errors,
       count(*) FILTER (WHERE a.ok AND a.count = 0) AS empty,
       avg(a.count) FILTER (WHERE a.ok) AS avg_count
FROM answers a JOIN rec_requests q USING (request_id)
GROUP BY ALL"""
)

UNRATED_CATALOG_BOOKS_SQL = (
    "WITH " + CONTENT_MODEL_CTE.split(",\ntoks AS")[0] + "," + MATRIX_CTE
    + """
SELECT c.id, c.title, (SELECT count(*) FROM shelf_marks s WHERE s.book_id = c.id) AS n_marks
FROM clean c WHERE c.id NOT IN (SELECT book_id FROM matrix)"""
)
