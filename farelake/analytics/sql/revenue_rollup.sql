SELECT
    CASE grouping("year", "month", district)
        WHEN 0 THEN 'district' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
    END AS "level",
    "year", "month", district,
    count(*) AS trips,
    coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0) AS fares,
    coalesce(sum(tip_amount) FILTER (isfinite(tip_amount)), 0) AS tips,
    coalesce(sum(tolls_amount) FILTER (isfinite(tolls_amount)), 0) AS tolls,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
FROM (${valid_history})
LEFT JOIN zones ON zone_id = pickup_zone_id
GROUP BY ROLLUP ("year", "month", district)
HAVING trips > 0
