"""DuckDB statements of what the rating jobs return.

The neighbour table is ranked over the full book x book table, absent pairs at
distance 1, as an independent brute-force check of the Spark job.
"""

from __future__ import annotations


def render(sql: str) -> str:
    """These statements have no placeholders."""
    return sql


# Rated marks: NaN read as null, rating 0 dropped, status projected away, distinct.
RATED_CTE = """
rated AS (
  SELECT DISTINCT book_id, user_id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating
  FROM shelf_marks
  WHERE rating IS NULL OR isnan(rating) OR rating <> 0
)"""

# The rating model: one cell per book and user, norms over each book's cells.
MATRIX_CTE = RATED_CTE + """,
cells AS (
  SELECT book_id, user_id, coalesce(max(rating), 0.0) AS rating
  FROM rated WHERE book_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY book_id, user_id
),
matrix AS (
  SELECT book_id, user_id, rating, sqrt(sum(rating * rating) OVER (PARTITION BY book_id)) AS book_norm
  FROM cells
),
pairs AS (
  SELECT a.book_id AS book_id, b.book_id AS rec_id, sum(a.rating * b.rating) AS dot, count(*) AS common_users,
         any_value(a.book_norm) AS na, any_value(b.book_norm) AS nb
  FROM matrix a JOIN matrix b ON a.user_id = b.user_id AND a.book_id <> b.book_id
  GROUP BY ALL
),
distances AS (
  SELECT book_id, rec_id, common_users,
         CASE WHEN na = 0 OR nb = 0 THEN 1.0 ELSE least(greatest(1 - dot / (na * nb), 0.0), 2.0) END AS distance
  FROM pairs
)"""

RATED_MARKS_DISTINCT_SQL = "WITH " + RATED_CTE + "\nSELECT book_id, user_id, rating FROM rated"

RATING_CONFLICTS_SQL = (
    "WITH "
    + RATED_CTE
    + """
SELECT book_id, user_id, count(*)::INT AS n_values, min(rating) AS min_rating, max(rating) AS max_rating,
       bool_or(rating IS NULL) AS has_null
FROM rated WHERE book_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY book_id, user_id HAVING count(*) > 1"""
)

KNN_MODEL_BUILD_SQL = "WITH " + MATRIX_CTE + "\nSELECT book_id, user_id, rating, book_norm FROM matrix"

RATING_PAIR_DISTANCES_SQL = "WITH " + MATRIX_CTE + "\nSELECT book_id, rec_id, distance, common_users FROM distances"

KNN_ALL_BOOKS_SQL = (
    "WITH "
    + MATRIX_CTE
    + """,
books AS (SELECT DISTINCT book_id FROM matrix),
allpairs AS (
  SELECT a.book_id, b.book_id AS rec_id, coalesce(d.distance, 1.0) AS distance
  FROM books a JOIN books b ON a.book_id <> b.book_id
  LEFT JOIN distances d ON d.book_id = a.book_id AND d.rec_id = b.book_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(distance, 6), rec_id) AS rank FROM allpairs
)
SELECT book_id, rank::INT AS rank, rec_id, distance FROM ranked WHERE rank <= 9"""
)

BOOK_RATING_SUMMARY_SQL = """
SELECT book_id, count(*) AS n_marks, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating <> 0) AS n_rated,
       avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating <> 0) AS avg_rating,
       book_id IN (SELECT id FROM book_catalog WHERE id IS NOT NULL) AS in_catalog
FROM shelf_marks WHERE book_id IS NOT NULL
GROUP BY book_id"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM shelf_marks WHERE user_id IS NOT NULL),
real AS (
  SELECT DISTINCT user_id, book_id, rating FROM rows
  WHERE book_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating <> 0
)
SELECT u.user_id, coalesce(b.n_books, 0) AS n_books, coalesce(r.n_rated, 0) AS n_rated, r.avg_rating
FROM (SELECT DISTINCT user_id FROM rows) u
LEFT JOIN (SELECT user_id, count(DISTINCT book_id) AS n_books FROM rows GROUP BY user_id) b USING (user_id)
LEFT JOIN (SELECT user_id, count(DISTINCT book_id) AS n_rated, avg(rating) AS avg_rating FROM real GROUP BY user_id) r
  USING (user_id)"""

RATING_VALUE_PROFILE_SQL = """
WITH classed AS (
  SELECT status,
         CASE WHEN rating IS NULL THEN 'null' WHEN isnan(rating) THEN 'nan' WHEN rating = 0 THEN 'zero'
              WHEN rating < 0 THEN 'negative' WHEN rating <> floor(rating) THEN 'fraction' ELSE 'whole' END
           AS rating_class,
         rating
  FROM shelf_marks
)
SELECT status, rating_class,
       CASE WHEN rating_class IN ('negative', 'fraction', 'whole') THEN rating END AS rating,
       count(*) AS rows
FROM classed GROUP BY ALL"""

MARKS_WITHOUT_CATALOG_SQL = """
SELECT book_id, count(*) AS n_marks, count(DISTINCT user_id) AS n_users
FROM shelf_marks
WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT id FROM book_catalog WHERE id IS NOT NULL)
GROUP BY book_id"""
