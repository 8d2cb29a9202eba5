, scanned AS (
  SELECT *, max(pickup_ms) OVER (ORDER BY arrival_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
           AS watermark,
         (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) AS window_start, (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) + 10000 AS window_end
  FROM valid_rides
), counted AS (
  SELECT * FROM scanned WHERE watermark IS NULL OR watermark < window_end - 1
), per_batch AS (
  SELECT (epoch_ms(arrival_ts) - (((epoch_ms(arrival_ts) % 1000) + 1000) % 1000)) AS batch_start, window_start, window_end, pickup, count(*) AS new_rides
  FROM counted GROUP BY 1, 2, 3, 4
)
SELECT batch_start, batch_start + 1000 AS batch_end, window_start, window_end, pickup,
       CAST(sum(new_rides) OVER (PARTITION BY window_start, pickup ORDER BY batch_start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rides
FROM per_batch
