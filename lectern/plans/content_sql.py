"""DuckDB statements of what the catalog and content jobs return.

They restate each job's result in plain SQL over views named after the stored
tables, by brute force where that is simplest (the content model ranks the full
book x book table), and serve as independent checks of the Spark jobs.
``{digits}`` stands for every character with ``str.isdigit()``; use
``render`` to fill it in.
"""

from __future__ import annotations

from lectern.functions.charclass import digit_chars


def render(sql: str) -> str:
    return sql.replace("{digits}", digit_chars().replace("'", "''"))


# Cleaned catalog: normalised tags, complete rows, first title and last tags per id.
CLEAN_CTE = """
norm AS (
  SELECT id, title, line_no,
         translate(replace(replace(lower(tags), ',', ' '), '  ', ' '), '{digits}', '') AS tags
  FROM book_catalog
  WHERE id IS NOT NULL AND title IS NOT NULL AND tags IS NOT NULL
),
clean AS (
  SELECT id, arg_min(title, line_no) AS title, arg_max(tags, line_no) AS tags, count(*)::INT AS n_rows
  FROM norm GROUP BY id
)"""

# Tag terms, vocabulary and unit-length TF-IDF weights of the cleaned catalog.
WEIGHTS_CTE = CLEAN_CTE + """,
toks AS (
  SELECT id, list_filter(regexp_extract_all(tags, '[\\p{L}\\p{N}_]{2,}'), lambda x: x NOT IN ('и', 'или')) AS t
  FROM clean
),
grams AS (
  SELECT id, t, n, unnest(range(1, len(t) - n + 2)) AS i
  FROM toks, (VALUES (1), (2), (3)) ns(n)
  WHERE len(t) >= n
),
tf AS (
  SELECT id, array_to_string(t[i:i + n - 1], ' ') AS term, count(*)::INT AS count
  FROM grams GROUP BY ALL
),
nbooks AS (SELECT count(*) AS n FROM clean),
vocab AS (
  SELECT term, count(*) AS df, ln((1 + any_value(n)) / (1 + count(*))) + 1 AS idf
  FROM tf, nbooks GROUP BY term
),
raw_w AS (SELECT id, term, count * idf AS w FROM tf JOIN vocab USING (term)),
weights AS (SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM raw_w),
scores AS (
  SELECT a.id AS book_id, b.id AS rec_id, sum(a.weight * b.weight) AS score
  FROM weights a JOIN weights b ON a.term = b.term AND a.id <> b.id
  GROUP BY ALL
)"""

CATALOG_CLEAN_SQL = "WITH " + CLEAN_CTE + "\nSELECT id, title, tags, n_rows FROM clean"

CATALOG_FIRST_N_SQL = (
    "WITH "
    + CLEAN_CTE
    + "\nSELECT line_no, id, title, tags FROM norm ORDER BY line_no LIMIT 1000"
)

TAG_TERMS_SQL = "WITH " + WEIGHTS_CTE + "\nSELECT id, term, count FROM tf"

TERM_DOCUMENT_FREQUENCY_SQL = "WITH " + WEIGHTS_CTE + "\nSELECT term, df, idf FROM vocab"

TFIDF_WEIGHTS_SQL = "WITH " + WEIGHTS_CTE + "\nSELECT id, term, weight FROM weights"

CONTENT_PAIR_SCORES_SQL = "WITH " + WEIGHTS_CTE + "\nSELECT book_id, rec_id, score FROM scores"

# Brute force: every ordered pair of distinct books, absent pairs scoring 0.
CONTENT_MODEL_BUILD_SQL = (
    "WITH "
    + WEIGHTS_CTE
    + """,
allpairs AS (
  SELECT a.id AS book_id, b.id AS rec_id, coalesce(s.score, 0.0) AS score
  FROM clean a JOIN clean b ON a.id <> b.id
  LEFT JOIN scores s ON s.book_id = a.id AND s.rec_id = b.id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, rec_id) AS rank
  FROM allpairs
)
SELECT book_id, rank::INT AS rank, rec_id, score FROM ranked WHERE rank <= 98"""
)

CATALOG_ID_CONFLICTS_SQL = """
WITH rows AS (SELECT * FROM book_catalog WHERE id IS NOT NULL),
pairs AS (SELECT id, count(*) AS n_pairs FROM (SELECT DISTINCT id, title, tags FROM rows) GROUP BY id)
SELECT id, count(*) AS n_rows,
       count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_titles,
       count(DISTINCT tags) + max(CASE WHEN tags IS NULL THEN 1 ELSE 0 END) AS n_tag_strings,
       arg_min(title, line_no) AS first_title,
       arg_max(tags, line_no) AS last_tags
FROM rows
WHERE id IN (SELECT id FROM pairs WHERE n_pairs > 1)
GROUP BY id"""

DUPLICATE_BOOKS_BY_TAGS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """,
toks AS (
  SELECT id, array_to_string(list_filter(regexp_extract_all(tags, '[\\p{L}\\p{N}_]{2,}'),
                                         lambda x: x NOT IN ('и', 'или')), ' ') AS tokens
  FROM clean
),
groups AS (
  SELECT tokens, min(id) AS group_id, count(*) AS group_size FROM toks WHERE tokens <> '' GROUP BY tokens
)
SELECT id, group_id, group_size, tokens FROM toks JOIN groups USING (tokens) WHERE group_size > 1"""
)
