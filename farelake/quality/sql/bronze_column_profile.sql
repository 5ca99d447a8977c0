WITH typed AS (${typed_bronze}),
texts AS (
    FROM (SELECT ${trip_columns} FROM bronze_trips)
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(*)))
), numbers AS (
    FROM (SELECT COLUMNS(${int_columns})::DOUBLE, COLUMNS(${double_columns}) FROM typed)
    UNPIVOT (number FOR column_name IN (COLUMNS(*)))
), unreadable AS (
    SELECT unnest(${unreadable_columns}) AS column_name FROM typed
)
SELECT column_name,
    coalesce(missing, 0) AS missing_count,
    coalesce(bad, 0) AS unreadable_count,
    coalesce(different, 0) AS distinct_texts,
    coalesce(longest, 0)::INTEGER AS max_length,
    min_value, max_value
FROM (SELECT unnest(${trip_column_names}) AS column_name)
LEFT JOIN (
    SELECT column_name,
        count(*) FILTER (coalesce(raw_text, '') = '') AS missing,
        count(DISTINCT nullif(raw_text, '')) AS different,
        max(length(raw_text)) AS longest
    FROM texts GROUP BY ALL
) USING (column_name)
LEFT JOIN (SELECT column_name, count(*) AS bad FROM unreadable GROUP BY ALL) USING (column_name)
LEFT JOIN (
    SELECT column_name, min(number) AS min_value, max(number) AS max_value
    FROM numbers WHERE isfinite(number) GROUP BY ALL
) USING (column_name)
