SELECT (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) AS window_start, (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) + 10000 AS window_end,
       pickup, count(*) AS rides
FROM valid_rides GROUP BY 1, 2, 3
