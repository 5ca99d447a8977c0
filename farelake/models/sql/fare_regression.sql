WITH metered AS (
    SELECT "year", "month", trip_distance AS x, trip_duration_minutes AS t, fare_amount AS y
    FROM (${valid_history})
    WHERE ratecodeid = 1 AND t <= 180 AND x <= 100 AND y > 0 AND y <= 500 AND NOT isnan(y)
), fits AS (
    SELECT "year", "month",
        if(var_pop(x) > 0 AND var_pop(t) > 0 AND 1 - corr(x, t) ^ 2 > 1e-12,
            var_pop(x) * var_pop(t) - covar_pop(x, t) ^ 2, NULL) AS determinant,
        (var_pop(t) * covar_pop(x, y) - covar_pop(x, t) * covar_pop(t, y)) / determinant AS per_mile,
        (var_pop(x) * covar_pop(t, y) - covar_pop(x, t) * covar_pop(x, y)) / determinant AS per_minute,
        avg(y) - per_mile * avg(x) - per_minute * avg(t) AS base_fare
    FROM metered
    GROUP BY "year", "month"
    HAVING count(*) >= 30
)
SELECT "year", "month", count(*) AS trips, base_fare, per_mile, per_minute,
    sqrt(avg((y - base_fare - per_mile * x - per_minute * t) ^ 2)) AS rmse
FROM metered JOIN fits USING ("year", "month")
GROUP BY ALL
