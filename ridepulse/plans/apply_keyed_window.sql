, per_driver AS (
  SELECT (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) AS window_start, pickup, driver, count(*) AS rides FROM valid_rides GROUP BY 1, 2, 3
)
SELECT window_start, window_start + 10000 AS window_end, pickup, CAST(sum(rides) AS BIGINT) AS rides,
       count(*) AS drivers, arg_min(driver, (-rides, driver)) AS top_driver
FROM per_driver GROUP BY 1, 3
