-- For every full hour, the ten zone cities with most departures in the 24 hours before it.
WITH m AS (
  SELECT published_at, value FROM flight_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
), e AS (
  SELECT published_at, json_extract_string(value, '$.data[' || i || '].departure.timezone') AS zone,
         TRY_CAST(json_extract_string(value, '$.data[' || i || '].departure.scheduled') AS TIMESTAMPTZ) AS scheduled
  FROM m, range(CAST(json_array_length(value, '$.data') AS BIGINT)) AS t(i)
), counted AS (
  SELECT split_part(zone, '/', 2) AS city, date_trunc('hour', scheduled) AS hour FROM e
  WHERE zone LIKE '%/%' AND scheduled BETWEEN CAST(published_at AS TIMESTAMPTZ) - INTERVAL 48 HOUR AND CAST(published_at AS TIMESTAMPTZ)
), moving AS (
  SELECT hour + to_hours(CAST(h AS INTEGER)) AS as_of, city, count(*) AS flight_count FROM counted, range(1, 25) AS t(h) GROUP BY ALL
)
SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY flight_count DESC, city) AS INTEGER) AS rank, city, flight_count
FROM moving QUALIFY rank <= 10
