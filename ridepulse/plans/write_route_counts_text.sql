SELECT '(' || route || ',' || CAST(rides AS VARCHAR) || ')' AS value FROM (
  SELECT (epoch_ms(arrival_ts) - (((epoch_ms(arrival_ts) % 10000) + 10000) % 10000)) AS window_start, pickup || dropoff AS route, count(*) AS rides
  FROM valid_trips GROUP BY 1, 2)
