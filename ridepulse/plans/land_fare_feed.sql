SELECT msg_id, topic_partition, msg_offset, arrival_ts, driver, pickup, pickup_ms, dropoff, dropoff_ms, final_ms, fare FROM valid_fares
