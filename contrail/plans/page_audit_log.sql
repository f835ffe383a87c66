-- One audit row per history message: pagination fields and the data array's size.
WITH v AS (
  SELECT msg_id, published_at,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END END AS doc
  FROM flight_messages
)
SELECT msg_id, published_at,
       TRY_CAST(json_extract(doc, '$.pagination.offset') AS BIGINT) AS page_offset,
       TRY_CAST(json_extract(doc, '$.pagination.count') AS BIGINT) AS page_count,
       TRY_CAST(json_extract(doc, '$.pagination.total') AS BIGINT) AS page_total,
       CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN CAST(json_array_length(doc, '$.data') AS INTEGER) END AS records,
       coalesce(json_type(doc, '$.data') = 'ARRAY', false) AS valid
FROM v
