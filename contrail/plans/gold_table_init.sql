-- Gold created from all of silver: rows per year and month, and the table's total.
WITH s AS (
  SELECT CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(flight_date AS DATE) END AS d
  FROM flight_records
), g AS (SELECT d FROM s WHERE d IS NOT NULL)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS rows_per_month,
       (SELECT count(*) FROM g) AS total_rows
FROM g GROUP BY 1, 2 ORDER BY 1, 2
