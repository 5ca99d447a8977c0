WITH events AS (
    (
        SELECT * FROM (${usable_corrections})
        QUALIFY row_number() OVER (PARTITION BY trip_id, changed_at ORDER BY correction_id DESC) = 1
    )
    UNION ALL BY NAME
    SELECT *, 'original' AS change_kind FROM (${history})
), spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY trip_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM events
)
SELECT trip_id,
    (row_number() OVER (PARTITION BY trip_id ORDER BY changed_at NULLS FIRST))::INTEGER AS "version",
    correction_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
    ${trip_columns}
FROM spans
WHERE change_kind <> 'delete'
