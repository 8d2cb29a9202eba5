, rides AS (
  SELECT driver, pickup, pickup_ms, dropoff, dropoff_ms, min(msg_id) AS msg_id
  FROM valid_fares GROUP BY driver, pickup, pickup_ms, dropoff, dropoff_ms, final_ms, fare
), ordered AS (
  SELECT *, lead(pickup) OVER following AS next_pickup, lead(pickup_ms) OVER following AS next_ms
  FROM rides WINDOW following AS (PARTITION BY driver ORDER BY pickup_ms, msg_id)
)
SELECT dropoff AS from_location, next_pickup AS to_location, count(*) AS drives, count(DISTINCT driver) AS drivers,
       CAST(sum(CAST(next_ms AS HUGEINT) - dropoff_ms) AS DOUBLE) / count(*) AS avg_gap_ms
FROM ordered
WHERE next_ms >= dropoff_ms AND CAST(next_ms AS HUGEINT) - pickup_ms <= 60000 AND next_pickup <> dropoff
GROUP BY 1, 2
