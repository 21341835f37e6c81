-- Opens the statements about deliveries: each line of both with its fields, its cells and why it is rejected.
WITH layouts AS (
    SELECT 'properties' AS dataset, list(column_name) AS names, list(column_type) AS types
    FROM (DESCRIBE material_properties)
    UNION ALL
    SELECT 'compositions', list(column_name), list(column_type) FROM (DESCRIBE material_compositions)
), lines AS (
    SELECT *, regexp_replace(raw_line, '^\x{FEFF}|\r$', '', 'g') AS text
    FROM (
        SELECT 'properties' AS dataset, * FROM property_csv_lines
        UNION ALL
        SELECT 'compositions', * FROM composition_csv_lines
    )
), split AS MATERIALIZED (
    SELECT *,
           regexp_matches(text, '^(sample_id|"sample_id")(,|$)') AS is_header,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               CASE WHEN token[1] = '"' THEN replace(token[2:-2], '""', '"') ELSE token END
               FOR token IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines JOIN layouts USING (dataset)
), filled AS (
    SELECT *, [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN field END FOR field IN fields] AS cells
    FROM split
), checked AS MATERIALIZED (
    SELECT *, list_position([
               cell IS NULL OR coalesce(CASE types[place]
                   WHEN 'VARCHAR' THEN true
                   WHEN 'BIGINT' THEN regexp_full_match(cell, ' *[+-]?\d+ *') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
                   WHEN 'INTEGER' THEN regexp_full_match(cell, ' *[+-]?\d+ *') AND TRY_CAST(cell AS INTEGER) IS NOT NULL
                   ELSE regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        AND isfinite(TRY_CAST(cell AS DOUBLE))
               END, false)
               FOR cell, place IN cells
           ], false) AS fault
    FROM filled
), classified AS (
    SELECT *,
           text = '' OR is_header AS skipped,
           CASE WHEN skipped THEN NULL
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
                WHEN cells[1] IS NULL OR fault = 1 THEN 'bad_id'
                WHEN fault IS NOT NULL THEN 'bad_number'
           END AS reason,
           NOT skipped AND reason IS NULL AS loaded
    FROM checked
), delivered_properties AS (
    SELECT TRY_CAST(cells[1] AS BIGINT) AS sample_id,
           TRY_CAST(cells[2] AS BIGINT) AS material_id,
           TRY_CAST(cells[3:83] AS DOUBLE[]) AS features,
           TRY_CAST(cells[84] AS DOUBLE) AS critical_temp,
           row_number() OVER (PARTITION BY sample_id ORDER BY exported_at DESC, line_id DESC) AS age
    FROM classified
    WHERE dataset = 'properties' AND loaded
)
