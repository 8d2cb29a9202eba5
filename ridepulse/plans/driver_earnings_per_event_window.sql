SELECT (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) AS window_start, (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) + 10000 AS window_end, driver,
       CAST(sum(fare) AS BIGINT) AS total_fare, count(*) AS rides
FROM valid_fares GROUP BY 1, 2, 3
