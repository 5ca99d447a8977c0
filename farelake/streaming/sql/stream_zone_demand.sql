SELECT pickup_zone_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS trips, sum(passenger_count)::BIGINT AS passengers
FROM (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, pickup) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (${valid_history})
    WHERE pickup_zone_id IS NOT NULL
)
GROUP BY ALL
