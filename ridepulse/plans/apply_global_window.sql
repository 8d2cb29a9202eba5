SELECT (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) AS window_start, (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) + 10000 AS window_end, driver,
       CAST(sum(fare) AS BIGINT) AS total_fare
FROM valid_fares GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY total_fare DESC, driver) = 1
