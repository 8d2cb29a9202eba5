, stage AS (
  SELECT (epoch_ms(arrival_ts) - (((epoch_ms(arrival_ts) % 5000) + 5000) % 5000)) AS stage_window_start, driver, CAST(sum(fare) AS BIGINT) AS total_fare
  FROM valid_fares GROUP BY 1, 2
)
SELECT stage_window_start + 5000 AS window_start, stage_window_start + 10000 AS window_end, driver, total_fare,
       stage_window_start
FROM stage
QUALIFY row_number() OVER (PARTITION BY stage_window_start ORDER BY total_fare DESC, driver) = 1
