SELECT code_field, code_value, code_label, coalesce(used, 0) AS trips,
    CASE
        WHEN code_value IS NULL THEN 'missing'
        WHEN code_label IS NULL THEN 'unknown'
        WHEN used IS NULL THEN 'unused'
        ELSE 'known'
    END AS status
FROM (
    SELECT code_field, code_value, count(*) AS used
    FROM trip_history
    UNPIVOT INCLUDE NULLS (code_value FOR code_field IN (vendorid, ratecodeid, payment_type))
    GROUP BY ALL
)
FULL JOIN (FROM code_labels WHERE code_field IN ('vendorid', 'ratecodeid', 'payment_type'))
    USING (code_field, code_value)
