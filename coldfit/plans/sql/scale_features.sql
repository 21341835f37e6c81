WITH used AS (
    SELECT sample_id, list_value(*COLUMNS(* EXCLUDE (sample_id, material_id, critical_temp))) AS vector
    FROM material_properties
    WHERE isfinite(CAST(COLUMNS(* EXCLUDE (sample_id, material_id, critical_temp)) AS DOUBLE))
), cells AS (
    SELECT sample_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS place FROM used
), stats AS (
    SELECT place, favg(x) AS mean, stddev_samp(x) AS std, min(x) < max(x) AS varies FROM cells GROUP BY place
)
SELECT sample_id, list(CASE WHEN varies THEN (x - mean) / std ELSE 0 END ORDER BY place) AS scaled_features
FROM cells JOIN stats USING (place)
GROUP BY sample_id
