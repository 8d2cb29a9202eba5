SELECT 'trip_feed' AS feed, line, arg_min(msg_id, (arrival_ts, msg_id)) AS first_msg_id,
       count(DISTINCT msg_id) AS records, count(*) AS landed_rows
FROM trip_feed WHERE line IS NOT NULL AND line <> ''
GROUP BY line HAVING count(DISTINCT msg_id) > 1 OR count(*) > 1
UNION ALL
SELECT 'ride_feed' AS feed, line, arg_min(msg_id, (arrival_ts, msg_id)) AS first_msg_id,
       count(DISTINCT msg_id) AS records, count(*) AS landed_rows
FROM ride_feed WHERE line IS NOT NULL AND line <> ''
GROUP BY line HAVING count(DISTINCT msg_id) > 1 OR count(*) > 1
UNION ALL
SELECT 'fare_feed' AS feed, line, arg_min(msg_id, (arrival_ts, msg_id)) AS first_msg_id,
       count(DISTINCT msg_id) AS records, count(*) AS landed_rows
FROM fare_feed WHERE line IS NOT NULL AND line <> ''
GROUP BY line HAVING count(DISTINCT msg_id) > 1 OR count(*) > 1
