WITH pickups AS (
    SELECT pickup, pickup_zone_id,
        max({'dropoff': dropoff, 'trip_id': trip_id, 'zone_id': dropoff_zone_id}) OVER (
            PARTITION BY cab_id ORDER BY pickup, trip_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS freed
    FROM (${valid_history})
    WHERE cab_id IS NOT NULL
), waits AS (
    SELECT freed.zone_id AS dropoff_zone_id, hour(freed.dropoff) AS dropoff_hour,
        date_diff('second', freed.dropoff, pickup) / 60 AS minutes,
        pickup_zone_id AS next_zone_id
    FROM pickups
)
SELECT dropoff_zone_id,
    CASE
        WHEN dropoff_hour BETWEEN 6 AND 11 THEN 'morning'
        WHEN dropoff_hour BETWEEN 12 AND 17 THEN 'afternoon'
        WHEN dropoff_hour BETWEEN 18 AND 22 THEN 'evening'
        ELSE 'late_night'
    END AS day_part,
    count(*) AS waits,
    quantile_cont(minutes, 0.5) AS median_minutes,
    quantile_cont(minutes, 0.9) AS p90_minutes,
    count(*) FILTER (next_zone_id = dropoff_zone_id) / count(*) AS same_zone_share
FROM waits
WHERE minutes BETWEEN 0 AND 240 AND dropoff_zone_id IS NOT NULL
GROUP BY ALL
