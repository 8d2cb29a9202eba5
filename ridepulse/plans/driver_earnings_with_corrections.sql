, scanned AS (
  SELECT *, max(pickup_ms) OVER (ORDER BY arrival_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000
           AS watermark,
         (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) AS window_start, (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) + 10000 AS window_end
  FROM valid_fares
), classified AS (
  SELECT *, CASE WHEN watermark IS NULL OR watermark < window_end - 1 THEN 'on_time'
                 WHEN watermark < window_end - 1 + 10000 THEN 'late_allowed'
                 ELSE 'dropped' END AS status
  FROM scanned
)
SELECT window_start, window_end, driver, CAST(sum(fare) AS BIGINT) AS total_fare, count(*) AS rides
FROM classified WHERE status <> 'dropped' GROUP BY 1, 2, 3
