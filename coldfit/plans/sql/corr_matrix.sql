WITH used AS (
    SELECT sample_id, CAST(COLUMNS(* EXCLUDE (sample_id, material_id)) AS DOUBLE)
    FROM material_properties
    WHERE isfinite(CAST(COLUMNS(* EXCLUDE (sample_id, material_id)) AS DOUBLE))
), cells AS (
    UNPIVOT used ON COLUMNS(* EXCLUDE (sample_id)) INTO NAME feature VALUE x
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.x, b.x) AS corr
    FROM cells AS a JOIN cells AS b USING (sample_id)
    GROUP BY ALL
    HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
), names AS (
    SELECT list(column_name) AS features
    FROM (DESCRIBE SELECT * EXCLUDE (sample_id, material_id) FROM material_properties)
), grid AS (
    SELECT feature_a, unnest(features) AS feature_b FROM (SELECT unnest(features) AS feature_a, features FROM names)
)
SELECT feature_a, feature_b, corr FROM grid LEFT JOIN pairs USING (feature_a, feature_b)
