, per_driver AS (
  SELECT (pickup_ms - (((pickup_ms % 3600000) + 3600000) % 3600000)) AS window_start, driver, count(*) AS rides FROM valid_fares GROUP BY 1, 2
), per_hour AS (
  SELECT window_start, sum(rides) AS window_rides FROM per_driver GROUP BY 1
)
SELECT d.window_start, d.window_start + 3600000 AS window_end, driver, rides AS rides_estimate,
       CAST(window_rides AS BIGINT) AS window_rides
FROM per_driver d JOIN per_hour h USING (window_start)
WHERE rides >= window_rides * 0.01
