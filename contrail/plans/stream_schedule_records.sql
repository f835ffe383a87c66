-- Every element of every JSON-array schedule message, with its position and arrival code.
WITH m AS (
  SELECT msg_id, value FROM schedule_messages WHERE json_valid(value) AND json_type(value) = 'ARRAY'
), e AS (
  SELECT msg_id, i AS record_pos, json_extract(value, '$[' || i || ']') AS r
  FROM m, range(CAST(json_array_length(value) AS BIGINT)) AS t(i)
)
SELECT msg_id, CAST(record_pos AS INTEGER) AS record_pos, json_extract_string(r, '$.arrival.iataCode') AS arr_iata,
       CAST(r AS VARCHAR) AS record
FROM e
