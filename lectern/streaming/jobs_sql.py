"""DuckDB statements of what the streaming jobs return once the whole log has landed."""

from __future__ import annotations

from lectern.plans.messages_sql import DECODED_CTE, render
from lectern.plans.requests_sql import PARSED_CTE

__all__ = ["render"]

MESSAGE_REDELIVERY_DEDUP_SQL = """
SELECT message_id,
       arg_min(queue, coalesce(epoch_us(received_at), 9223372036854775807)) AS queue,
       arg_min(body, coalesce(epoch_us(received_at), 9223372036854775807)) AS body,
       min(received_at) AS first_received_at, count(*) AS deliveries
FROM queue_messages WHERE frame = 'MESSAGE' AND message_id IS NOT NULL
GROUP BY message_id"""

QUEUE_ARRIVAL_WINDOWS_SQL = """
WITH rows AS (
  SELECT queue, received_at::TIMESTAMP AS received_at,
         make_timestamp(TRY_CAST(headers['timestamp'] AS BIGINT) * 1000) AS sent_at
  FROM queue_messages WHERE frame = 'MESSAGE' AND regexp_matches(headers['timestamp'], '^[0-9]+$')
)
SELECT queue, time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 > 600) AS late
FROM rows WHERE sent_at IS NOT NULL GROUP BY ALL"""

REQUEST_TRAFFIC_WINDOWS_SQL = (
    "WITH " + PARSED_CTE
    + """
SELECT endpoint, time_bucket(INTERVAL 1 HOUR, timezone('UTC', requested_at)) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE book_id IS NULL OR num_recs IS NULL) AS malformed
FROM parsed GROUP BY ALL"""
)

ACTIVITY_STREAM_BOOK_COUNTS_SQL = (
    "WITH " + DECODED_CTE
    + """,
rows AS (
  SELECT TRY_CAST(f_element AS BIGINT) AS book_id, TRY_CAST(f_user AS BIGINT) AS user_id,
         CASE WHEN regexp_matches(f_weight, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(f_weight AS DOUBLE) END AS rating,
         received_at
  FROM flagged WHERE ok AND queue = 'activities' AND NOT bad_rating
)
SELECT book_id, count(*) AS activities, count(DISTINCT user_id) AS users, avg(rating) AS avg_rating,
       max(received_at) AS last_received_at
FROM rows WHERE book_id IS NOT NULL GROUP BY book_id"""
)
