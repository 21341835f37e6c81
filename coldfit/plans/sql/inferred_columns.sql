SELECT file_name,
       CAST(place - 1 AS INTEGER) AS field_index,
       header[place] AS column_name,
       count(*) AS n_values,
       count(*) - count(cell) AS n_missing,
       CASE WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?\d+ *')) = count(*)
                THEN 'bigint'
            WHEN count(*) FILTER (
                regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(cell AS DOUBLE))
            ) = count(cell) THEN 'double'
            ELSE 'string'
       END AS inferred_type
FROM (
    SELECT file_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM classified
    WHERE dataset = 'compositions' AND NOT skipped AND len(cells) = 89
)
LEFT JOIN (
    SELECT file_name, arg_min_null(fields, line_id) AS header
    FROM classified
    WHERE dataset = 'compositions' AND is_header
    GROUP BY file_name
) USING (file_name)
GROUP BY ALL
