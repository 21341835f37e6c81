WITH dense AS (
    SELECT sample_id, list_value(*COLUMNS('^el_')) AS vector
    FROM material_compositions
    WHERE isfinite(COLUMNS('^el_'))
)
SELECT sample_id,
       CAST(len(vector) AS INTEGER) AS vector_size,
       CAST([slot FOR slot IN range(len(vector)) IF vector[slot + 1] != 0] AS INTEGER[]) AS indices,
       [quantity FOR quantity IN vector IF quantity != 0] AS quantities
FROM dense
