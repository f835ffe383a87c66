-- The ten countries with most departures in the legacy table.
SELECT country, country_code, departures
FROM country_stats
WHERE departures IS NOT NULL
ORDER BY departures DESC, country ASC
LIMIT 10
