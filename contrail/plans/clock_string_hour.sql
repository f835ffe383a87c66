-- Clock text of every schedule record and the hour written before its first ':'.
WITH m AS (
  SELECT msg_id, value FROM schedule_messages WHERE json_valid(value) AND json_type(value) = 'ARRAY'
), e AS (
  SELECT msg_id, i AS record_pos, json_extract(value, '$[' || i || ']') AS r
  FROM m, range(CAST(json_array_length(value) AS BIGINT)) AS t(i)
), t AS (
  SELECT msg_id, record_pos,
         json_extract_string(r, '$.departure.scheduledTime') AS dep_time,
         json_extract_string(r, '$.arrival.scheduledTime') AS arr_time
  FROM e
)
SELECT msg_id, CAST(record_pos AS INTEGER) AS record_pos,
       dep_time,
       CASE WHEN length(dep_time) >= 2 AND regexp_full_match(split_part(dep_time, ':', 1), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(dep_time, ':', 1) AS INTEGER) END AS dep_hour,
       arr_time,
       CASE WHEN length(arr_time) >= 2 AND regexp_full_match(split_part(arr_time, ':', 1), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(arr_time, ':', 1) AS INTEGER) END AS arr_hour
FROM t
