SELECT (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) AS window_start, (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) + 10000 AS window_end, count(*) AS rides,
       min(epoch_ms(arrival_ts) - pickup_ms) AS min_lag_ms, max(epoch_ms(arrival_ts) - pickup_ms) AS max_lag_ms, avg(epoch_ms(arrival_ts) - pickup_ms) AS avg_lag_ms,
       count(*) FILTER (WHERE epoch_ms(arrival_ts) - pickup_ms > 2000) AS over_2s
FROM valid_fares GROUP BY 1, 2
