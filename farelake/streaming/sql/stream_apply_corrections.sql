WITH deciding AS (
    SELECT * FROM (${usable_corrections})
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY changed_at DESC, correction_id DESC) = 1
)
SELECT trip_id, ${trip_columns}, correction_id AS last_correction_id
FROM deciding
WHERE change_kind = 'upsert'
UNION ALL
SELECT *, NULL FROM (${history}) WHERE trip_id NOT IN (SELECT trip_id FROM deciding)
