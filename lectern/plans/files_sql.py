"""DuckDB statements of what the file jobs return.

DuckDB's regular expressions have no look-behind, so fields are taken from the
line with a ';' put in front, each match starting at its separator.
"""

from __future__ import annotations

from lectern.plans.content_sql import CONTENT_MODEL_BUILD_SQL
from lectern.plans.content_sql import render as render_content
from lectern.plans.ratings_sql import KNN_MODEL_BUILD_SQL


def render(sql: str) -> str:
    return render_content(sql)


_TOKENS = "'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', " \
          "'1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', ''"

# Parsed upload lines: kind by file name, fields unquoted and nulled, line verdict.
PARSED_LINES_CTE = f"""
lines AS (
  SELECT file_name, line_no, text,
         CASE WHEN ends_with(file_name, 'book_names.csv') THEN 'catalog'
              WHEN ends_with(file_name, 'bookmarks.csv') THEN 'ratings' END AS kind
  FROM upload_lines
),
split AS (
  SELECT *, list_transform(regexp_extract_all(';' || text, ';("(?:[^"]|"")*"[^;]*|[^;]*)', 1),
    lambda f: CASE WHEN regexp_matches(f, '^"(?:[^"]|"")*"[^;]*$')
                   THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                        || regexp_extract(f, '^"(?:[^"]|"")*"([^;]*)$', 1)
                   ELSE f END) AS raw
  FROM lines
),
fields AS (
  SELECT *, list_transform(raw, lambda f: CASE WHEN f IN ({_TOKENS}) THEN NULL ELSE f END) AS f
  FROM split
),
typed AS (
  SELECT *,
         CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'blank'
              WHEN len(f) > CASE kind WHEN 'catalog' THEN 3 ELSE 4 END THEN 'too_many_fields'
              ELSE 'kept' END AS line_status,
         CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+(\\.0)?$')
              THEN TRY_CAST(regexp_replace(f[1], '\\.0$', '') AS BIGINT) END AS n1,
         CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+(\\.0)?$')
              THEN TRY_CAST(regexp_replace(f[2], '\\.0$', '') AS BIGINT) END AS n2,
         CASE WHEN regexp_matches(f[3], '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN TRY_CAST(f[3] AS DOUBLE) END AS d3
  FROM fields WHERE kind IS NOT NULL
)"""

CATALOG_CSV_READ_SQL = (
    "WITH " + PARSED_LINES_CTE
    + "\nSELECT file_name, line_no, n1 AS id, f[2] AS title, f[3] AS tags FROM typed"
    + " WHERE kind = 'catalog' AND line_status = 'kept'"
)

RATINGS_CSV_READ_SQL = (
    "WITH " + PARSED_LINES_CTE
    + "\nSELECT file_name, line_no, n1 AS book_id, n2 AS user_id, d3 AS rating, f[4] AS status FROM typed"
    + " WHERE kind = 'ratings' AND line_status = 'kept'"
)

UPLOAD_LINE_REJECTS_SQL = (
    "WITH " + PARSED_LINES_CTE
    + """,
verdicts AS (
  SELECT file_name, line_no, text,
         CASE WHEN line_status <> 'kept' THEN line_status
              WHEN (f[1] IS NOT NULL AND n1 IS NULL)
                OR (kind = 'ratings' AND ((f[2] IS NOT NULL AND n2 IS NULL) OR (f[3] IS NOT NULL AND d3 IS NULL)))
              THEN 'bad_number' END AS reason
  FROM typed
)
SELECT file_name, line_no, reason, text FROM verdicts WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, 'unknown_file', text FROM lines WHERE kind IS NULL"""
)

CATALOG_SNAPSHOT_WRITE_SQL = f"""
SELECT id,
       CASE WHEN title IN ({_TOKENS}) THEN NULL ELSE title END AS title,
       CASE WHEN tags IN ({_TOKENS}) THEN NULL ELSE tags END AS tags
FROM book_catalog"""

RATINGS_SNAPSHOT_WRITE_SQL = f"""
SELECT book_id, user_id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
       CASE WHEN status IN ({_TOKENS}) THEN NULL ELSE status END AS status
FROM shelf_marks"""

# The upload reader's rows stand in for the stored tables of the model statements.
UPLOADED_CATALOG_VIEW = (
    "WITH " + PARSED_LINES_CTE
    + "\nSELECT n1 AS id, f[2] AS title, f[3] AS tags,"
    + " row_number() OVER (ORDER BY file_name, line_no) AS line_no FROM typed"
    + " WHERE kind = 'catalog' AND line_status = 'kept'"
)

UPLOADED_RATINGS_VIEW = (
    "WITH " + PARSED_LINES_CTE
    + "\nSELECT n1 AS book_id, n2 AS user_id, d3 AS rating, f[4] AS status FROM typed"
    + " WHERE kind = 'ratings' AND line_status = 'kept'"
)


def _over(view_sql: str, table: str, query_sql: str) -> str:
    """``query_sql`` with its reads of ``table`` replaced by ``view_sql``."""
    body = query_sql.strip()
    assert body.startswith("WITH ")
    return f"WITH {table}_src AS ({view_sql}),\n" + body[5:].replace(f"FROM {table}", f"FROM {table}_src")


UPLOAD_CONTENT_MODEL_BUILD_SQL = _over(UPLOADED_CATALOG_VIEW, "book_catalog", CONTENT_MODEL_BUILD_SQL)

UPLOAD_KNN_MODEL_BUILD_SQL = _over(UPLOADED_RATINGS_VIEW, "shelf_marks", KNN_MODEL_BUILD_SQL)
