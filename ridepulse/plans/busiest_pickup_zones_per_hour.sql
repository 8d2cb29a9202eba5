, per_zone AS (
  SELECT pickup_ms - (((pickup_ms % 3600000) + 3600000) % 3600000) AS window_start, pickup, count(*) AS rides
  FROM valid_fares GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY rides DESC, pickup) AS INTEGER) AS rank,
         sum(rides) OVER (PARTITION BY window_start) AS hour_rides
  FROM per_zone
)
SELECT window_start, window_start + 3600000 AS window_end, rank, pickup, rides, rides / hour_rides AS share
FROM ranked WHERE rank <= 5
