SELECT msg_id, driver || ',' || pickup || ',' || CAST(pickup_ms AS VARCHAR) || ',' || dropoff || ','
       || CAST(dropoff_ms AS VARCHAR) || ',' || CAST(final_ms AS VARCHAR) AS line
FROM valid_rides
