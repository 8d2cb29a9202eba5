SELECT DISTINCT 'trip_feed' AS feed, msg_id, reason, field FROM trip_checked WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'ride_feed' AS feed, msg_id, reason, field FROM ride_checked_own WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'fare_feed' AS feed, msg_id, reason, field FROM fare_checked WHERE reason IS NOT NULL
