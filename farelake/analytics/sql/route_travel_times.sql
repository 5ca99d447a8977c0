SELECT pickup_zone_id, dropoff_zone_id,
    origin.zone_name AS pickup_zone_name, destination.zone_name AS dropoff_zone_name,
    count(*) AS trips,
    quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
    quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes,
    avg(trip_distance) FILTER (isfinite(trip_distance)) AS avg_distance
FROM (${valid_history})
LEFT JOIN zones AS origin ON origin.zone_id = pickup_zone_id
LEFT JOIN zones AS destination ON destination.zone_id = dropoff_zone_id
WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
GROUP BY ALL
