SELECT "year", "month", day_part,
    (row_number() OVER (period ORDER BY trips DESC, pickup_zone_id, dropoff_zone_id))::INTEGER
        AS "position",
    pickup_zone_id, dropoff_zone_id, trips, trips / sum(trips) OVER period AS "share"
FROM (
    SELECT "year", "month", day_part, pickup_zone_id, dropoff_zone_id, count(*) AS trips
    FROM (${valid_history})
    WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
    GROUP BY ALL
)
WINDOW period AS (PARTITION BY "year", "month", day_part)
QUALIFY "position" <= 10
