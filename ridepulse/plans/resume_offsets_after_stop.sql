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
), positions AS (
  SELECT g.group_id, g.topic, e.topic_partition,
         coalesce(l.committed_offset, e.end_offset, e.first_offset) AS resume_offset,
         l.committed_offset IS NOT NULL AS from_commit
  FROM (SELECT DISTINCT group_id, topic FROM group_commits) g
  JOIN ends e ON e.topic = g.topic
  LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic_partition = e.topic_partition AND l.topic = g.topic
)
SELECT p.group_id, p.topic, p.topic_partition, p.resume_offset, p.from_commit,
       (SELECT count(DISTINCT r.msg_id) FROM records r
        WHERE r.topic = p.topic AND r.topic_partition = p.topic_partition AND r.msg_offset >= p.resume_offset)
         AS pending_records
FROM positions p
