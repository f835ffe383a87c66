-- The daily cap of 90,000 flights applied to pages in offset order per UTC pull date.
WITH p AS (
  SELECT msg_id, msg_offset, CAST(timezone('UTC', published_at) AS DATE) AS pull_date,
         coalesce(TRY_CAST(json_extract(
           CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END END,
           '$.pagination.count') AS BIGINT), 0) AS cnt
  FROM flight_messages
), s AS (
  SELECT *, sum(cnt) OVER (PARTITION BY pull_date ORDER BY msg_offset, msg_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ingested
  FROM p
)
SELECT msg_id, pull_date, CAST(ingested AS BIGINT) AS ingested, ingested - cnt < 90000 AS taken FROM s
