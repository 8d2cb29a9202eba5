SELECT (dropoff_ms - (((dropoff_ms % 10000) + 10000) % 10000)) AS window_start, (dropoff_ms - (((dropoff_ms % 10000) + 10000) % 10000)) + 10000 AS window_end, dropoff,
       count(*) AS rides
FROM fare_topic_rides GROUP BY 1, 2, 3
