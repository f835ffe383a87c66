-- The first copy (smallest offset, then id) of every distinct message text.
WITH r AS (
  SELECT msg_id, published_at,
         row_number() OVER (PARTITION BY value ORDER BY msg_offset, msg_id) AS rn,
         count(*) OVER (PARTITION BY value) AS copies
  FROM flight_messages
)
SELECT msg_id, published_at, CAST(copies AS INTEGER) AS copies FROM r WHERE rn = 1
