, records AS (
  SELECT DISTINCT 'trip_feed' AS feed, msg_id, topic_partition, date_trunc('minute', arrival_ts) AS minute_start,
         reason IS NOT NULL AS rejected FROM trip_checked
  UNION ALL
  SELECT DISTINCT 'ride_feed', msg_id, topic_partition, date_trunc('minute', arrival_ts), reason IS NOT NULL
  FROM ride_checked_own
  UNION ALL
  SELECT DISTINCT 'fare_feed', msg_id, topic_partition, date_trunc('minute', arrival_ts), reason IS NOT NULL
  FROM fare_checked
)
SELECT feed, topic_partition, minute_start, count(*) AS records, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE rejected) / count(*) AS reject_rate
FROM records GROUP BY feed, topic_partition, minute_start
