SELECT vendorid,
    lag(pickup) OVER (PARTITION BY vendorid ORDER BY pickup) AS gap_start,
    pickup AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds
FROM (SELECT DISTINCT vendorid, date_trunc('second', tpep_pickup_datetime) AS pickup FROM (${history}))
WHERE vendorid IS NOT NULL
QUALIFY gap_seconds > 21600
