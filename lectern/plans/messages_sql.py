"""DuckDB statements of what the message jobs return.

``{space}`` stands for the class of ``str.isspace()`` characters; use
``render`` to fill it in (together with the catalog placeholders).
"""

from __future__ import annotations

from lectern.functions.charclass import space_class
from lectern.plans.content_sql import render as render_content


def render(sql: str) -> str:
    return render_content(sql.replace("{space}", space_class()))


# Decoded landing rows: title, field map (last duplicate key wins), ok, reason.
DECODED_CTE = """
staged AS (
  SELECT *,
         contains(body, '{') AND contains(body, '}') AS braced,
         regexp_extract(body, '^([^{]*)\\{', 1) AS t,
         string_split(regexp_extract(body, '^[^{}]*\\{([^}]*)\\}', 1), ', ') AS pieces
  FROM queue_messages
),
reasoned AS (
  SELECT *,
         CASE WHEN frame = 'ERROR' THEN 'error_frame'
              WHEN NOT braced THEN 'no_braces'
              WHEN NOT list_bool_and(list_transform(pieces, lambda p: len(string_split(p, '=')) = 2)) THEN 'bad_field'
         END AS reason,
         list_transform(pieces, lambda p: regexp_replace(string_split(p, '=')[1], '^{space}+|{space}+$', '', 'g')) AS keys,
         list_transform(pieces, lambda p: regexp_replace(coalesce(string_split(p, '=')[2], ''), '^{space}+|{space}+$', '', 'g')) AS vals
  FROM staged
),
decoded AS (
  SELECT message_id, queue, frame, headers, body, received_at,
         CASE WHEN reason IS NULL THEN t END AS title,
         CASE WHEN reason IS NULL THEN map_from_entries(list_transform(list_distinct(keys),
              lambda k: {'k': k, 'v': vals[len(keys) - list_position(list_reverse(keys), k) + 1]})) END AS fields,
         reason IS NULL AS ok, reason
  FROM reasoned
),
checked AS (
  SELECT *,
         fields['element'] AS f_element, fields['userId'] AS f_user, fields['weight'] AS f_weight,
         fields['name'] AS f_name, fields['tagsString'] AS f_tags
  FROM decoded
),
flagged AS (
  SELECT *,
         ok AND queue = 'element' AND f_element IS NOT NULL
           AND NOT coalesce(regexp_matches(f_element, '^[+-]?[0-9]+$') AND TRY_CAST(f_element AS BIGINT) IS NOT NULL, false)
           AS bad_catalog,
         ok AND queue = 'activities' AND (
           (f_element IS NOT NULL AND NOT coalesce(regexp_matches(f_element, '^[+-]?[0-9]+$')
                                                   AND TRY_CAST(f_element AS BIGINT) IS NOT NULL, false))
           OR (f_user IS NOT NULL AND NOT coalesce(regexp_matches(f_user, '^[+-]?[0-9]+$')
                                                   AND TRY_CAST(f_user AS BIGINT) IS NOT NULL, false))
           OR (f_weight IS NOT NULL AND NOT (regexp_matches(f_weight, '^[+-]?[0-9]+(\\.[0-9]+)?$') OR f_weight = 'NaN'))
         ) AS bad_rating
  FROM checked
)"""

MESSAGE_DECODE_SQL = (
    "WITH " + DECODED_CTE + "\nSELECT message_id, queue, frame, received_at, title, fields, ok, reason FROM decoded"
)

DEAD_LETTERS_CTE = DECODED_CTE + """,
letters AS (
  SELECT message_id, queue, frame, body, received_at,
         CASE WHEN NOT ok THEN reason WHEN bad_catalog OR bad_rating THEN 'bad_value' END AS reason
  FROM flagged
  WHERE NOT ok OR bad_catalog OR bad_rating
)"""

MESSAGE_DEAD_LETTERS_SQL = "WITH " + DEAD_LETTERS_CTE + "\nSELECT * FROM letters"

CATALOG_ROWS_FROM_MESSAGES_SQL = (
    "WITH " + DECODED_CTE
    + """
SELECT message_id, received_at, TRY_CAST(f_element AS BIGINT) AS id, f_name AS title,
       regexp_replace(f_tags, '^"+|"+$', '', 'g') AS tags
FROM flagged WHERE ok AND queue = 'element' AND NOT bad_catalog"""
)

RATING_ROWS_FROM_MESSAGES_SQL = (
    "WITH " + DECODED_CTE
    + """
SELECT message_id, received_at, TRY_CAST(f_element AS BIGINT) AS book_id, TRY_CAST(f_user AS BIGINT) AS user_id,
       CASE WHEN regexp_matches(f_weight, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(f_weight AS DOUBLE) END AS rating,
       NULL::VARCHAR AS status
FROM flagged WHERE ok AND queue = 'activities' AND NOT bad_rating"""
)

LATENCY_CTE = """
latency AS (
  SELECT message_id, queue, make_timestamp(TRY_CAST(headers['timestamp'] AS BIGINT) * 1000) AS sent_at,
         received_at::TIMESTAMP AS received_at,
         coalesce(headers['redelivered'] = 'true', false) AS redelivered
  FROM queue_messages
  WHERE frame = 'MESSAGE' AND received_at IS NOT NULL AND regexp_matches(headers['timestamp'], '^[0-9]+$')
)"""

LATE_MESSAGE_REPORT_SQL = (
    "WITH " + LATENCY_CTE
    + """
SELECT message_id, queue, sent_at, received_at,
       (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS latency_seconds, redelivered
FROM latency WHERE (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 > 600"""
)

DEAD_LETTER_SUMMARY_SQL = (
    "WITH " + DEAD_LETTERS_CTE
    + """
SELECT queue, CAST(timezone('UTC', received_at) AS DATE) AS day, reason, count(*) AS rows,
       count(DISTINCT message_id) AS distinct_ids
FROM letters GROUP BY ALL"""
)

QUEUE_STATUS_PEEK_SQL = (
    "WITH " + DECODED_CTE
    + """
SELECT q.queue, coalesce(s.pending, 0) AS pending, s.oldest_received_at, s.newest_received_at
FROM (VALUES ('element'), ('activities')) q(queue)
LEFT JOIN (
  SELECT queue, count(*) AS pending, min(received_at) AS oldest_received_at, max(received_at) AS newest_received_at
  FROM decoded WHERE ok GROUP BY queue
) s USING (queue)"""
)
