, ordered AS (
  SELECT driver, pickup_ms, fare, msg_id,
         CAST(pickup_ms AS HUGEINT) - lag(pickup_ms) OVER (PARTITION BY driver ORDER BY pickup_ms, msg_id) AS gap
  FROM valid_fares
), numbered AS (
  SELECT *, sum(CASE WHEN gap <= 60000 THEN 0 ELSE 1 END) OVER (PARTITION BY driver ORDER BY pickup_ms, msg_id) AS shift
  FROM ordered
)
SELECT driver, min(pickup_ms) AS shift_start, max(pickup_ms) AS shift_end, count(*) AS rides,
       CAST(sum(fare) AS BIGINT) AS total_fare
FROM numbered GROUP BY driver, shift
