, steps AS (
  SELECT topic_partition, next_offset AS low,
         lag(next_offset) OVER (PARTITION BY topic_partition ORDER BY commit_ts, commit_id) AS high
  FROM group_commits WHERE group_id = 'earnings-reader' AND topic = 'fare-events'
)
SELECT (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) AS window_start, (pickup_ms - (((pickup_ms % 10000) + 10000) % 10000)) + 10000 AS window_end, driver,
       count(*) AS repeated_rides, CAST(sum(fare) AS BIGINT) AS repeated_fare
FROM valid_fares f JOIN steps s
  ON s.topic_partition = f.topic_partition AND f.msg_offset >= s.low AND f.msg_offset < s.high
GROUP BY 1, 2, 3
