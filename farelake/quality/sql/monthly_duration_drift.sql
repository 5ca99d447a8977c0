WITH months AS (
    SELECT "year", "month", count(*) AS trips,
        histogram(least(floor(trip_duration_minutes / 5), 24)::BIGINT) AS bins
    FROM (${valid_history})
    GROUP BY ALL
)
SELECT this."year", this."month", this.trips, coalesce(earlier.trips, 0) AS previous_trips,
    list_sum([
        abs(coalesce(this.bins[b], 0) / this.trips - coalesce(earlier.bins[b], 0) / earlier.trips)
        FOR b IN range(25)
    ]) / 2 AS drift
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier."year" * 12 + earlier."month" + 1 = this."year" * 12 + this."month"
