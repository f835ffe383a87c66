-- Rows at the bronze, silver, gold and labelled stages.
SELECT 'bronze' AS stage, count(*) AS rows FROM flight_records
UNION ALL
SELECT 'silver', count(*) FROM flight_records
WHERE regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(flight_date AS DATE) IS NOT NULL
UNION ALL
SELECT 'gold', count(*) FROM loaded_flights
UNION ALL
SELECT 'labelled', count(*) FROM loaded_flights
WHERE regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(arr_delay AS DOUBLE))
