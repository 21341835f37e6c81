SELECT sample_id,
       list_value(*COLUMNS('^wtd_gmean_'), number_of_elements) AS features,
       CASE WHEN isfinite(critical_temp) THEN critical_temp END AS critical_temp
FROM material_properties
WHERE isfinite(COLUMNS('^wtd_gmean_')) AND number_of_elements IS NOT NULL
