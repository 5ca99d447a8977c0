SELECT trip_id, vendorid, total_amount,
    if(problem = 'not_finite', NULL, summed) AS charges_sum,
    (6 - list_count([fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge]))
        ::INTEGER AS null_charges,
    problem
FROM (
    SELECT *,
        coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
            + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) AS summed,
        CASE
            WHEN NOT (isfinite(summed) AND isfinite(total_amount)) THEN 'not_finite'
            WHEN total_amount - summed > 0.005 THEN 'overbilled'
            WHEN summed - total_amount > 0.005 THEN 'underbilled'
        END AS problem
    FROM trip_history
)
WHERE problem IS NOT NULL
