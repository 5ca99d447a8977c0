WITH edges AS (
    SELECT zone_id, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM zones
    WHERE len(boundary) >= 3
        AND list_bool_and([coalesce(isfinite(c.lon) AND isfinite(c.lat), false) FOR c IN boundary])
), inside AS (
    SELECT trip_id, pickup_zone_id, zone_id
    FROM trip_history
    JOIN edges
        ON pickup_latitude >= least(a.lat, b.lat) AND pickup_latitude < greatest(a.lat, b.lat)
    WHERE isfinite(pickup_longitude)
    GROUP BY ALL
    HAVING count(*) FILTER (
        pickup_longitude < (b.lon - a.lon) * (pickup_latitude - a.lat) / (b.lat - a.lat) + a.lon
    ) & 1 = 1
)
SELECT trip_id, pickup_zone_id AS reported_zone_id, min(zone_id) AS located_zone_id,
    if(pickup_zone_id IS NULL, 'filled', 'changed') AS repair
FROM inside
GROUP BY trip_id, pickup_zone_id
HAVING pickup_zone_id IS DISTINCT FROM min(zone_id)
