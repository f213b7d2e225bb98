WITH file_columns AS (
    SELECT file_id, folder, file_name, unnest(header) AS column_name,
           unnest(range(1, len(header) + 1)) AS column_no
    FROM (SELECT *, string_split(lower(header_line), ',') AS header FROM source_files)
)
SELECT folder, file_name, column_no, column_name,
       CASE WHEN column_name = 'order_hour_of_day' THEN 'string'
            WHEN bool_and(is_integer) FILTER (value <> '') THEN 'bigint'
            WHEN bool_and(is_number) FILTER (value <> '') THEN 'double' ELSE 'string' END AS inferred_type,
       count(*) FILTER (value <> '') AS filled_values, count(*) FILTER (value = '') AS empty_values
FROM file_columns LEFT JOIN csv_fields USING (file_id, column_no, column_name)
GROUP BY folder, file_name, column_no, column_name
