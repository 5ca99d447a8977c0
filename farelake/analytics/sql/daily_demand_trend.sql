WITH daily AS (
    SELECT pickup_zone_id, trip_date, count(*) AS trips
    FROM (${valid_history})
    WHERE pickup_zone_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, trips / nullif(trips_week_before, 0) AS week_ratio
FROM (
    SELECT this.*,
        sum(other.trips) FILTER (other.trip_date > this.trip_date - 7) / 7 AS avg_trips_7d,
        coalesce(max(other.trips) FILTER (other.trip_date = this.trip_date - 7), 0)
            AS trips_week_before
    FROM daily AS this
    JOIN daily AS other
        ON other.pickup_zone_id = this.pickup_zone_id
        AND other.trip_date BETWEEN this.trip_date - 7 AND this.trip_date
    GROUP BY ALL
)
