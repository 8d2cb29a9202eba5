, sides AS (
  SELECT (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) AS window_start, pickup AS location, 1 AS p, 0 AS d FROM fare_topic_rides
  UNION ALL
  SELECT (dropoff_ms - (((dropoff_ms % 10000) + 10000) % 10000)) AS window_start, dropoff AS location, 0 AS p, 1 AS d FROM fare_topic_rides
)
SELECT window_start, window_start + 10000 AS window_end, location, CAST(sum(p) AS BIGINT) AS pickups,
       CAST(sum(d) AS BIGINT) AS dropoffs, CAST(sum(p) - sum(d) AS BIGINT) AS net
FROM sides GROUP BY 1, 3
