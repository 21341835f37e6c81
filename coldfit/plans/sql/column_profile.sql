WITH cells AS (
    SELECT 'properties' AS dataset, column_name, x
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (sample_id, material_id)) AS DOUBLE) FROM material_properties)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'compositions', column_name, x
    FROM (SELECT * EXCLUDE (sample_id, material) FROM material_compositions)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
), marked AS (
    SELECT *, CASE WHEN isfinite(x) THEN x END AS finite FROM cells
)
SELECT dataset, column_name,
       count(*) FILTER (x IS NULL) AS n_null,
       count(*) FILTER (isnan(x)) AS n_nan,
       count(*) FILTER (isinf(x)) AS n_infinite,
       count(finite) AS n_finite,
       count(*) FILTER (x = 0) AS n_zero,
       min(finite) AS min_value,
       max(finite) AS max_value,
       avg(finite) AS mean_value,
       stddev_samp(finite) AS stddev_value
FROM marked
GROUP BY dataset, column_name
