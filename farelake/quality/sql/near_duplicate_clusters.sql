WITH RECURSIVE timed AS (
    SELECT trip_id, cab_id, total_amount,
        floor(epoch(tpep_pickup_datetime)) AS pickup, floor(epoch(tpep_dropoff_datetime)) AS dropoff
    FROM trip_history
    WHERE isfinite(total_amount)
), links AS (
    SELECT a.trip_id, b.trip_id AS other_id
    FROM timed AS a JOIN timed AS b USING (cab_id, total_amount)
    WHERE a.trip_id <> b.trip_id AND abs(a.pickup - b.pickup) <= 5 AND abs(a.dropoff - b.dropoff) <= 5
), reachable AS (
    SELECT trip_id, other_id FROM links
    UNION
    SELECT reachable.trip_id, links.other_id
    FROM reachable JOIN links ON links.trip_id = reachable.other_id
)
SELECT trip_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
