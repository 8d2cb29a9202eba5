, scanned AS (
  SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
           AS watermark,
         (event_ms - (((event_ms % 10000) + 10000) % 10000)) AS window_start, (event_ms - (((event_ms % 10000) + 10000) % 10000)) + 10000 AS window_end
  FROM valid_trips
), classified AS (
  SELECT *, CASE WHEN watermark IS NULL OR watermark < window_end - 1 THEN 'on_time'
                 WHEN watermark < window_end - 1 + 0 THEN 'late_allowed'
                 ELSE 'dropped' END AS status
  FROM scanned
)
SELECT window_start, window_end, count(*) AS rides FROM classified WHERE status = 'on_time' GROUP BY 1, 2
