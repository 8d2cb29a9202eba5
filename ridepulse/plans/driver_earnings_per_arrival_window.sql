SELECT (epoch_ms(arrival_ts) - (((epoch_ms(arrival_ts) % 5000) + 5000) % 5000)) AS window_start, (epoch_ms(arrival_ts) - (((epoch_ms(arrival_ts) % 5000) + 5000) % 5000)) + 5000 AS window_end, driver,
       CAST(sum(fare) AS BIGINT) AS total_fare
FROM valid_fares GROUP BY 1, 2, 3
