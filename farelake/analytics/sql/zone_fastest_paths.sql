WITH RECURSIVE mapped AS (
    SELECT zone_id FROM zones WHERE boundary IS NOT NULL
), legs AS (
    SELECT pickup_zone_id AS from_zone_id, dropoff_zone_id AS to_zone_id,
        median(duration_seconds) AS cost
    FROM (${valid_history})
    WHERE pickup_zone_id <> dropoff_zone_id
        AND pickup_zone_id IN (FROM mapped) AND dropoff_zone_id IN (FROM mapped)
    GROUP BY ALL
    HAVING count(*) >= 3
), paths AS (
    -- Each step holds the best paths of one more leg, until a step improves nothing.
    SELECT *, true AS improved FROM legs
    UNION ALL
    SELECT paths.from_zone_id, onward.to_zone_id, min(paths.cost + onward.cost),
        min(paths.cost + onward.cost) IS DISTINCT FROM min(paths.cost) FILTER (onward.cost = 0)
            AS is_better
    FROM paths
    JOIN (FROM legs UNION ALL SELECT zone_id, zone_id, 0 FROM mapped) AS onward
        ON onward.from_zone_id = paths.to_zone_id
    WHERE paths.from_zone_id <> onward.to_zone_id
    GROUP BY paths.from_zone_id, onward.to_zone_id
    QUALIFY bool_or(is_better) OVER ()
)
SELECT from_zone_id, to_zone_id, min(paths.cost) / 60 AS fastest_minutes,
    min(legs.cost) / 60 AS direct_minutes
FROM paths LEFT JOIN legs USING (from_zone_id, to_zone_id)
GROUP BY ALL
