WITH RECURSIVE trips AS (
    SELECT pickup_zone_id, duration_seconds::HUGEINT AS x FROM (${valid_history})
), steps AS (
    SELECT pickup_zone_id, 0 AS step, count(*) AS n, sum(x) AS total, sum(x * x) AS squares,
        min(x) AS shortest, max(x) AS longest
    FROM trips
    GROUP BY pickup_zone_id
    UNION ALL
    SELECT s.pickup_zone_id, s.step + 1, count(*), sum(x), sum(x * x), min(x), max(x)
    FROM steps AS s
    JOIN trips ON trips.pickup_zone_id IS NOT DISTINCT FROM s.pickup_zone_id
    WHERE x BETWEEN shortest AND longest
        AND (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)
    GROUP BY s.pickup_zone_id, s.step, s.n
    HAVING count(*) < s.n
)
SELECT pickup_zone_id, max(n) AS trips, min(n) AS kept_trips, max(step) AS rounds,
    arg_max(total / n / 60, step) AS mean_minutes,
    arg_max(sqrt(n * squares - total * total) / n / 60, step) AS stddev_minutes,
    min(longest) / 60 AS max_minutes
FROM steps
GROUP BY pickup_zone_id
