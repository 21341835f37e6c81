WITH used AS (
    SELECT sample_id, COLUMNS('^wtd_gmean_') FROM material_properties WHERE isfinite(COLUMNS('^wtd_gmean_'))
), cells AS (
    UNPIVOT used ON COLUMNS('^wtd_gmean_') INTO NAME feature VALUE x
), stats AS (
    SELECT feature, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS low, max(x) AS high FROM cells GROUP BY feature
)
SELECT sample_id, feature,
       CASE WHEN high > low THEN x - mean ELSE 0 END AS centered,
       CASE WHEN high > low THEN x / std ELSE 0 END AS scaled,
       CASE WHEN high > low THEN (x - low) / (high - low) ELSE 0.5 END AS min_max
FROM cells JOIN stats USING (feature)
