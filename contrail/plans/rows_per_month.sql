-- Gold rows per year and month of the parsed flight date.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(flight_date AS DATE) END AS d
  FROM loaded_flights
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS rows_per_month
FROM d GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
