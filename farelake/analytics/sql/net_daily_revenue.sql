WITH charged AS (
    SELECT * FROM (${valid_history}) WHERE isfinite(total_amount)
), cancelled AS (
    SELECT charge_trip_id AS trip_id, refund_trip_id FROM (${refund_matching})
), clusters AS (
    WITH trip_history AS (SELECT * FROM charged)
    SELECT * FROM (${near_duplicate_clusters})
), judged AS (
    SELECT trip_date, total_amount, CASE
        WHEN cluster_id <> trip_id THEN 'retried'
        WHEN count(refund_trip_id) OVER (PARTITION BY coalesce(cluster_id, trip_id)) > 0 THEN 'refunded'
        ELSE 'net'
    END AS kind
    FROM charged LEFT JOIN clusters USING (trip_id) LEFT JOIN cancelled USING (trip_id)
)
SELECT trip_date,
    count(*) FILTER (kind = 'retried') AS retried_trips,
    coalesce(sum(total_amount) FILTER (kind = 'retried'), 0) AS retried_revenue,
    count(*) FILTER (kind = 'refunded') AS refunded_trips,
    coalesce(sum(total_amount) FILTER (kind = 'refunded'), 0) AS refunded_revenue,
    count(*) FILTER (kind = 'net') AS net_trips,
    coalesce(sum(total_amount) FILTER (kind = 'net'), 0) AS net_revenue
FROM judged
GROUP BY ALL
