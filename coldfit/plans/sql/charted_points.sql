-- Opens feature_label_scatter.sql and feature_label_density.sql: the finite points of the eight scatters.
WITH points AS (
    SELECT sample_id, feature, feature_value, critical_temp
    FROM (UNPIVOT material_properties ON COLUMNS('^wtd_gmean_') INTO NAME feature VALUE feature_value)
    WHERE isfinite(feature_value) AND isfinite(critical_temp)
)
