-- The ten zone cities with most history-topic departures scheduled from 2026-01-30T00:00Z on.
WITH m AS (
  SELECT msg_id, value FROM flight_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
), e AS (
  SELECT json_extract_string(value, '$.data[' || i || '].departure.timezone') AS zone,
         json_extract_string(value, '$.data[' || i || '].departure.scheduled') AS scheduled
  FROM m, range(CAST(json_array_length(value, '$.data') AS BIGINT)) AS t(i)
)
SELECT split_part(zone, '/', 2) AS city, count(*) AS flight_count
FROM e
WHERE zone LIKE '%/%'
  AND regexp_full_match(scheduled, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
  AND TRY_CAST(scheduled AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-01-30 00:00:00+00'
GROUP BY 1
ORDER BY flight_count DESC, city ASC
LIMIT 10
