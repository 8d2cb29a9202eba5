, scanned AS (
  SELECT *, max(pickup_ms) OVER (ORDER BY arrival_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen,
         pickup_ms - (((pickup_ms % 10000) + 10000) % 10000) AS window_start
  FROM valid_fares
), delays AS (
  SELECT CAST(unnest([0, 1000, 2000, 5000, 10000, 20000, 30000, 60000]) AS BIGINT) AS delay_ms
), marked AS (
  SELECT delay_ms, window_start, driver, fare, seen IS NOT NULL AND seen - delay_ms >= window_start + 9999 AS late
  FROM scanned CROSS JOIN delays
), winners AS (
  SELECT delay_ms, window_start, driver, sum(fare) AS total FROM marked WHERE NOT late GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY delay_ms, window_start ORDER BY total DESC, driver) = 1
), truth AS (
  SELECT window_start, driver, sum(fare) AS total FROM scanned GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY total DESC, driver) = 1
), dropped AS (
  SELECT delay_ms, count(*) FILTER (WHERE late) AS rides, coalesce(sum(fare) FILTER (WHERE late), 0) AS fare
  FROM marked GROUP BY 1
), windows AS (
  SELECT d.delay_ms, count(*) FILTER (WHERE w.driver IS NULL) AS lost, count(*) FILTER (WHERE w.driver <> t.driver) AS wrong
  FROM delays d CROSS JOIN truth t LEFT JOIN winners w ON w.delay_ms = d.delay_ms AND w.window_start = t.window_start
  GROUP BY 1
)
SELECT delay_ms, rides AS dropped_rides, CAST(fare AS BIGINT) AS dropped_fare, lost AS lost_windows, wrong AS wrong_winners
FROM dropped JOIN windows USING (delay_ms)
