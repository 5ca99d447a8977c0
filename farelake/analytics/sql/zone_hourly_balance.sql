WITH trips AS (${valid_history}), ends AS (
    SELECT pickup_zone_id AS zone_id, date_trunc('hour', pickup) AS hour_start, -1 AS flow FROM trips
    UNION ALL
    SELECT dropoff_zone_id, date_trunc('hour', dropoff), 1 FROM trips
)
SELECT zone_id, hour_start,
    count(*) FILTER (flow < 0) AS pickups,
    count(*) FILTER (flow > 0) AS dropoffs,
    sum(flow)::BIGINT AS net_inflow,
    (sum(sum(flow)) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS day_net_inflow
FROM ends
WHERE zone_id IS NOT NULL
GROUP BY zone_id, hour_start
