SELECT trip_id, pickup_zone_id, duration_seconds,
    q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM (
    SELECT *,
        quantile_cont(duration_seconds, 0.25) OVER (PARTITION BY pickup_zone_id) AS q1,
        quantile_cont(duration_seconds, 0.75) OVER (PARTITION BY pickup_zone_id) AS q3
    FROM (${valid_history})
)
WHERE duration_seconds < low_fence OR duration_seconds > high_fence
