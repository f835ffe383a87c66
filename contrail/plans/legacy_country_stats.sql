-- The legacy per-country table holds fewer than 100 rows, so all of it.
SELECT * FROM country_stats
