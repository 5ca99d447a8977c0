SELECT trip_id, cab_id, -latest.negated_id AS earlier_trip_id,
    date_diff('second', pickup, least(dropoff, latest.dropoff)) AS overlap_seconds
FROM (
    SELECT *, max({dropoff: dropoff, negated_id: -trip_id}) OVER (
        PARTITION BY cab_id ORDER BY pickup, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest
    FROM (${valid_history})
    WHERE cab_id IS NOT NULL
)
WHERE latest.dropoff > pickup
