-- The newest report of every flight, by when its page was published, and the number of its reports.
WITH m AS (
  SELECT msg_id, published_at, value FROM flight_updates
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
), e AS (
  SELECT msg_id, published_at, i AS data_pos, json_extract(value, '$.data[' || i || ']') AS r
  FROM m, range(CAST(json_array_length(value, '$.data') AS BIGINT)) AS t(i)
), t AS (
  SELECT CASE WHEN regexp_full_match(json_extract_string(r, '$.flight_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(r, '$.flight_date') AS DATE) END AS flight_date,
         json_extract_string(r, '$.flight.number') AS flight_number,
         json_extract_string(r, '$.flight_status') AS flight_status,
         json_extract_string(r, '$.departure.iata') AS dep_airport,
         json_extract_string(r, '$.arrival.iata') AS arr_airport,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.departure.delay'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(r, '$.departure.delay') AS DOUBLE) END AS dep_delay,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.arrival.delay'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(r, '$.arrival.delay') AS DOUBLE) END AS arr_delay,
         published_at AS reported_at, msg_id, data_pos
  FROM e
)
SELECT flight_date, flight_number, flight_status, dep_airport, arr_airport, dep_delay, arr_delay, reported_at,
       count(*) OVER (PARTITION BY flight_date, flight_number) AS reports
FROM t WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_date, flight_number ORDER BY reported_at DESC, msg_id DESC, data_pos DESC) = 1
