WITH used AS (
    SELECT material_id, critical_temp FROM material_properties
    WHERE material_id IS NOT NULL AND isfinite(critical_temp)
)
SELECT material_id,
       count(*) AS n_samples,
       avg(critical_temp) AS mean_temp,
       min(critical_temp) AS min_temp,
       max(critical_temp) AS max_temp,
       stddev_samp(critical_temp) AS stddev_temp,
       CASE WHEN min(critical_temp) = max(critical_temp) THEN 0
            ELSE var_pop(critical_temp) * count(*) / (SELECT var_pop(critical_temp) * count(*) FROM used)
       END AS variance_share
FROM used
GROUP BY material_id
HAVING count(*) > 1
