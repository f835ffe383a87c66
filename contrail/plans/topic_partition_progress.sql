-- Per topic partition: its messages and records, the offsets missing between its first and last, and the next one.
WITH m AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
                 THEN json_array_length(value, '$.data') ELSE 0 END AS n
  FROM flight_updates
)
SELECT topic_partition, count(*) AS messages, CAST(sum(n) AS BIGINT) AS records, count(*) FILTER (n = 0) AS without_records,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       max(msg_offset) + 1 AS next_offset, max(published_at) AS last_published_at
FROM m GROUP BY topic_partition
