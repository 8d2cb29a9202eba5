-- Landing rules of the three feeds, as DuckDB SQL over views trip_feed, ride_feed, fare_feed.
-- Lines split at every comma after trailing commas are removed; numeric fields are an optional
-- sign and decimal digits (any Unicode decimal digit, mapped to ASCII by the translate table,
-- which only fields holding non-ASCII characters need).
WITH
trip_split AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM trip_feed
),
trip_typed AS (
  SELECT *, CASE WHEN strlen(f[1]) = length(f[1]) THEN f[1] ELSE translate(f[1], '{digits}', '{values}') END AS n0 FROM trip_split
),
trip_checked AS (
  SELECT msg_id, topic_partition, msg_offset, arrival_ts, line,
         TRY_CAST(n0 AS BIGINT) AS event_ms, f[2] AS pickup, f[3] AS dropoff,
         CASE WHEN line IS NULL THEN 'null_value'
              WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(n0, '[+-]?[0-9]+') THEN 'not_integer'
              WHEN TRY_CAST(n0 AS BIGINT) IS NULL THEN 'out_of_range' END AS reason,
         CASE WHEN line IS NULL OR len(f) < 3 THEN NULL
              WHEN NOT regexp_full_match(n0, '[+-]?[0-9]+') OR TRY_CAST(n0 AS BIGINT) IS NULL THEN 0 END AS field
  FROM trip_typed
),
ride_like AS (
  SELECT 'ride_feed' AS feed, * FROM ride_feed UNION ALL SELECT 'fare_feed' AS feed, * FROM fare_feed
),
ride_split AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM ride_like
),
ride_typed AS (
  SELECT *, CASE WHEN strlen(f[3]) = length(f[3]) THEN f[3] ELSE translate(f[3], '{digits}', '{values}') END AS n2, CASE WHEN strlen(f[5]) = length(f[5]) THEN f[5] ELSE translate(f[5], '{digits}', '{values}') END AS n4,
         CASE WHEN strlen(f[6]) = length(f[6]) THEN f[6] ELSE translate(f[6], '{digits}', '{values}') END AS n5, CASE WHEN strlen(f[7]) = length(f[7]) THEN f[7] ELSE translate(f[7], '{digits}', '{values}') END AS n6
  FROM ride_split
),
ride_checked AS (
  SELECT feed, msg_id, topic_partition, msg_offset, arrival_ts, line,
         f[1] AS driver, f[2] AS pickup, TRY_CAST(n2 AS BIGINT) AS pickup_ms, f[4] AS dropoff,
         TRY_CAST(n4 AS BIGINT) AS dropoff_ms, TRY_CAST(n5 AS BIGINT) AS final_ms, TRY_CAST(n6 AS INTEGER) AS fare,
         CASE WHEN line IS NULL THEN 'null_value'
              WHEN len(f) < 6 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(n2, '[+-]?[0-9]+') THEN 'not_integer'
              WHEN TRY_CAST(n2 AS BIGINT) IS NULL THEN 'out_of_range'
              WHEN NOT regexp_full_match(n4, '[+-]?[0-9]+') THEN 'not_integer'
              WHEN TRY_CAST(n4 AS BIGINT) IS NULL THEN 'out_of_range'
              WHEN NOT regexp_full_match(n5, '[+-]?[0-9]+') THEN 'not_integer'
              WHEN TRY_CAST(n5 AS BIGINT) IS NULL THEN 'out_of_range' END AS ride_reason,
         CASE WHEN line IS NULL OR len(f) < 6 THEN NULL
              WHEN NOT regexp_full_match(n2, '[+-]?[0-9]+') OR TRY_CAST(n2 AS BIGINT) IS NULL THEN 2
              WHEN NOT regexp_full_match(n4, '[+-]?[0-9]+') OR TRY_CAST(n4 AS BIGINT) IS NULL THEN 4
              WHEN NOT regexp_full_match(n5, '[+-]?[0-9]+') OR TRY_CAST(n5 AS BIGINT) IS NULL THEN 5 END AS ride_field,
         len(f) AS n_fields,
         regexp_full_match(n6, '[+-]?[0-9]+') AS fare_shaped
  FROM ride_typed
),
fare_checked AS (
  SELECT *,
         CASE WHEN line IS NULL THEN 'null_value'
              WHEN n_fields < 7 THEN 'too_few_fields'
              WHEN ride_reason IS NOT NULL THEN ride_reason
              WHEN NOT fare_shaped THEN 'not_integer'
              WHEN fare IS NULL THEN 'out_of_range' END AS reason,
         CASE WHEN line IS NULL OR n_fields < 7 THEN NULL
              WHEN ride_reason IS NOT NULL THEN ride_field
              WHEN NOT fare_shaped OR fare IS NULL THEN 6 END AS field
  FROM ride_checked WHERE feed = 'fare_feed'
),
ride_checked_own AS (
  SELECT *, ride_reason AS reason, ride_field AS field FROM ride_checked WHERE feed = 'ride_feed'
),
valid_trips AS (
  SELECT DISTINCT msg_id, topic_partition, msg_offset, arrival_ts, event_ms, pickup, dropoff
  FROM trip_checked WHERE reason IS NULL
),
valid_rides AS (
  SELECT DISTINCT msg_id, topic_partition, msg_offset, arrival_ts, driver, pickup, pickup_ms, dropoff,
         dropoff_ms, final_ms
  FROM ride_checked_own WHERE reason IS NULL
),
valid_fares AS (
  SELECT DISTINCT msg_id, topic_partition, msg_offset, arrival_ts, driver, pickup, pickup_ms, dropoff,
         dropoff_ms, final_ms, fare
  FROM fare_checked WHERE reason IS NULL
),
fare_topic_rides AS (
  SELECT DISTINCT msg_id, topic_partition, msg_offset, arrival_ts, driver, pickup, pickup_ms, dropoff,
         dropoff_ms, final_ms
  FROM ride_checked WHERE feed = 'fare_feed' AND ride_reason IS NULL
)
