WITH marked AS (
    SELECT *, pickup - INTERVAL 4 HOUR > max(dropoff) OVER (
        PARTITION BY cab_id ORDER BY pickup, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_break
    FROM (${valid_history})
    WHERE cab_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (after_break) OVER (PARTITION BY cab_id ORDER BY pickup, trip_id) AS shift
    FROM marked
)
SELECT cab_id, min(pickup) AS shift_start, max(dropoff) AS shift_end,
    count(*) AS trips,
    sum(trip_duration_minutes) AS trip_minutes,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
FROM numbered
GROUP BY cab_id, shift
