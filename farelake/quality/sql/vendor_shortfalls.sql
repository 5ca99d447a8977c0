WITH daily AS (
    SELECT vendorid, tpep_pickup_datetime::DATE AS trip_date, count(*) AS trips
    FROM (${history})
    WHERE vendorid IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT v.vendorid, d.trip_date,
        coalesce(sum(seen.trips) FILTER (
            seen.vendorid = v.vendorid AND seen.trip_date = d.trip_date
        ), 0)::BIGINT AS own,
        sum(seen.trips) FILTER (seen.vendorid <> v.vendorid AND seen.trip_date = d.trip_date) AS others,
        sum(seen.trips) FILTER (seen.vendorid = v.vendorid AND seen.trip_date < d.trip_date)
            / sum(seen.trips) FILTER (seen.vendorid <> v.vendorid AND seen.trip_date < d.trip_date)
            AS proportion
    FROM (SELECT DISTINCT trip_date FROM daily) AS d
    JOIN (SELECT vendorid, min(trip_date) AS first_date FROM daily GROUP BY ALL) AS v
        ON v.first_date < d.trip_date
    JOIN daily AS seen ON seen.trip_date BETWEEN d.trip_date - 28 AND d.trip_date
    GROUP BY ALL
)
SELECT vendorid, trip_date, own AS trips, others * proportion AS expected_trips
FROM compared
WHERE own < 0.75 * expected_trips
    AND own < expected_trips - 4 * sqrt(expected_trips * (1 + proportion))
