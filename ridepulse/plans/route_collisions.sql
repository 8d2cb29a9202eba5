SELECT (epoch_ms(arrival_ts) - (((epoch_ms(arrival_ts) % 10000) + 10000) % 10000)) AS window_start, (epoch_ms(arrival_ts) - (((epoch_ms(arrival_ts) % 10000) + 10000) % 10000)) + 10000 AS window_end, pickup || dropoff AS route,
       count(DISTINCT (pickup, dropoff)) AS pairs, count(*) AS rides
FROM valid_trips GROUP BY 1, 2, 3 HAVING count(DISTINCT (pickup, dropoff)) > 1
