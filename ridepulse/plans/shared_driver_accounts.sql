, rides AS (
  SELECT row_number() OVER () AS id, driver, pickup_ms, dropoff_ms
  FROM (SELECT DISTINCT driver, pickup, pickup_ms, dropoff, dropoff_ms, final_ms, fare FROM valid_fares)
  WHERE dropoff_ms > pickup_ms
), meetings AS (
  SELECT a.driver, a.id, count(*) FILTER (WHERE b.id <> a.id) AS others,
         count(*) FILTER (WHERE b.pickup_ms <= a.pickup_ms) AS at_start
  FROM rides a JOIN rides b ON a.driver = b.driver AND a.pickup_ms < b.dropoff_ms AND b.pickup_ms < a.dropoff_ms
  GROUP BY a.driver, a.id
)
SELECT driver, count(*) AS rides, count(*) FILTER (WHERE others > 0) AS overlapping_rides, max(at_start) AS max_at_once
FROM meetings GROUP BY driver HAVING max(at_start) > 1
