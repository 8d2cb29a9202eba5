, scanned AS (
  SELECT *, max(pickup_ms) OVER (ORDER BY arrival_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
           AS watermark,
         pickup_ms - (((pickup_ms % 10000) + 10000) % 10000) AS window_start
  FROM valid_rides
)
SELECT window_start, window_start + 10000 AS window_end, pickup, count(*) AS rides,
       max(epoch_ms(arrival_ts) // 1000 * 1000) AS last_slice, count(DISTINCT epoch_ms(arrival_ts) // 1000) AS versions
FROM scanned WHERE watermark IS NULL OR watermark < window_start + 9999 + 10000
GROUP BY window_start, pickup
