, w AS (SELECT *, (epoch_ms(arrival_ts) - (((epoch_ms(arrival_ts) % 10000) + 10000) % 10000)) AS window_start FROM valid_trips)
SELECT window_start, window_start + 10000 AS window_end,
       arg_min(event_ms, (arrival_ts, msg_id)) AS event_ms, arg_min(pickup, (arrival_ts, msg_id)) AS pickup,
       arg_min(dropoff, (arrival_ts, msg_id)) AS dropoff, count(*) AS rides
FROM w GROUP BY window_start
