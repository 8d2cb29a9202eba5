SELECT msg_id, topic_partition, msg_offset, arrival_ts, event_ms, pickup, dropoff FROM valid_trips
