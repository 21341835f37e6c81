SELECT TRY_CAST(cells[1] AS BIGINT) AS sample_id,
       TRY_CAST(cells[2:87] AS DOUBLE[]) AS features,
       TRY_CAST(cells[88] AS DOUBLE) AS critical_temp,
       cells[89] AS material
FROM classified
WHERE dataset = 'compositions' AND loaded
