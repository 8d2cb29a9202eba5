SELECT topic_partition, date_trunc('minute', arrival_ts) AS minute_start, count(*) AS rides,
       count(*) FILTER (WHERE epoch_ms(arrival_ts) - pickup_ms > 1000) AS late_rides,
       count(*) FILTER (WHERE epoch_ms(arrival_ts) - pickup_ms > 1000) / count(*) AS late_share
FROM valid_fares GROUP BY 1, 2
