, restart AS (
  SELECT (min(epoch_us(commit_ts)) + max(epoch_us(commit_ts))) // 2 AS at_us FROM group_commits
), records AS (
  SELECT 'trip-events' AS topic, topic_partition, msg_offset, msg_id, arrival_ts FROM trip_feed
  UNION ALL SELECT 'ride-events', topic_partition, msg_offset, msg_id, arrival_ts FROM ride_feed
  UNION ALL SELECT 'fare-events', topic_partition, msg_offset, msg_id, arrival_ts FROM fare_feed
), latest AS (
  SELECT group_id, topic, topic_partition, arg_max(next_offset, (commit_ts, commit_id)) AS committed_offset
  FROM group_commits, restart WHERE epoch_us(commit_ts) <= at_us
  GROUP BY 1, 2, 3
), ends AS (
  SELECT topic, topic_partition, min(msg_offset) AS first_offset,
         max(msg_offset) FILTER (WHERE epoch_us(arrival_ts) <= at_us) + 1 AS end_offset
  FROM records, restart GROUP BY 1, 2
)
SELECT l.group_id, l.topic, l.topic_partition, l.committed_offset,
       coalesce(e.end_offset, l.committed_offset) AS end_offset,
       coalesce(e.end_offset, l.committed_offset) - l.committed_offset AS lag
FROM latest l LEFT JOIN ends e USING (topic, topic_partition)
