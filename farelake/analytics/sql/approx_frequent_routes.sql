SELECT pickup_zone_id, dropoff_zone_id,
    count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS all_trips
FROM (${valid_history})
WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
GROUP BY pickup_zone_id, dropoff_zone_id
QUALIFY estimated_trips * 1000 >= all_trips
