-- Every element of every valid history page, with its position and date text.
WITH m AS (
  SELECT msg_id, value FROM flight_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
), e AS (
  SELECT msg_id, i AS data_pos, json_extract(value, '$.data[' || i || ']') AS r
  FROM m, range(CAST(json_array_length(value, '$.data') AS BIGINT)) AS t(i)
)
SELECT msg_id, CAST(data_pos AS INTEGER) AS data_pos, json_extract_string(r, '$.flight_date') AS flight_date,
       CAST(r AS VARCHAR) AS record
FROM e
