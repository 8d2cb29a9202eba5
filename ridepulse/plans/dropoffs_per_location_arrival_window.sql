SELECT (epoch_ms(arrival_ts) - (((epoch_ms(arrival_ts) % 10000) + 10000) % 10000)) AS window_start, (epoch_ms(arrival_ts) - (((epoch_ms(arrival_ts) % 10000) + 10000) % 10000)) + 10000 AS window_end, dropoff,
       count(*) AS rides
FROM fare_topic_rides GROUP BY 1, 2, 3
