, scanned AS (
  SELECT *, max(pickup_ms) OVER (ORDER BY arrival_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000
           AS watermark,
         pickup_ms - (((pickup_ms % 10000) + 10000) % 10000) AS window_start
  FROM valid_fares
), marked AS (
  SELECT *, watermark IS NOT NULL AND watermark >= window_start + 9999 AS late FROM scanned
), reported AS (
  SELECT window_start, driver, sum(fare) AS total FROM marked WHERE NOT late GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY total DESC, driver) = 1
), rides AS (
  SELECT DISTINCT window_start, driver, pickup, pickup_ms, dropoff, dropoff_ms, final_ms, fare FROM marked
), truth AS (
  SELECT window_start, driver, sum(fare) AS total FROM rides GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY total DESC, driver) = 1
), records AS (
  SELECT window_start, count(*) AS n, count(*) FILTER (WHERE late) AS late FROM marked GROUP BY 1
), ride_counts AS (
  SELECT window_start, count(*) AS n FROM rides GROUP BY 1
)
SELECT t.window_start, t.window_start + 10000 AS window_end, r.driver AS reported_driver,
       CAST(r.total AS BIGINT) AS reported_fare, t.driver AS true_driver, CAST(t.total AS BIGINT) AS true_fare,
       c.late AS late_records, c.n - k.n AS resent_records
FROM truth t JOIN records c USING (window_start) JOIN ride_counts k USING (window_start)
LEFT JOIN reported r USING (window_start)
WHERE r.driver IS DISTINCT FROM t.driver
