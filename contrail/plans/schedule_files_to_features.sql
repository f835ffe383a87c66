-- The newest record of each target date and flight number in bronze schedule files that are one valid JSON array.
WITH f AS (
  SELECT file_id, landed_at, content FROM schedule_files WHERE json_valid(content) AND json_type(content) = 'ARRAY'
), e AS (
  SELECT file_id, landed_at, i AS file_pos, json_extract(content, '$[' || i || ']') AS r
  FROM f, range(CAST(json_array_length(content) AS BIGINT)) AS t(i)
), t AS (
  SELECT CAST(landed_at AS DATE) + 8 AS target_date,
         json_extract_string(r, '$.flight.number') AS flight_number,
         json_extract_string(r, '$.airline.name') AS airline,
         json_extract_string(r, '$.departure.iataCode') AS dep_airport,
         json_extract_string(r, '$.arrival.iataCode') AS arr_airport,
         json_extract_string(r, '$.departure.scheduledTime') AS dep_time,
         json_extract_string(r, '$.arrival.scheduledTime') AS arr_time,
         landed_at, file_id, file_pos
  FROM e
), newest AS (
  SELECT * FROM t WHERE flight_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY target_date, flight_number ORDER BY landed_at DESC, file_id DESC, file_pos DESC) = 1
)
SELECT CAST(target_date AS DATE) AS target_date, flight_number, airline, dep_airport, arr_airport,
       CASE WHEN length(dep_time) >= 2 AND regexp_full_match(split_part(dep_time, ':', 1), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(dep_time, ':', 1) AS INTEGER) END AS dep_hour,
       CASE WHEN length(arr_time) >= 2 AND regexp_full_match(split_part(arr_time, ':', 1), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(arr_time, ':', 1) AS INTEGER) END AS arr_hour,
       month(target_date) AS month, day(target_date) AS day
FROM newest
