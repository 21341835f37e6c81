WITH stated AS (
    SELECT sample_id, number_of_elements, CASE WHEN isfinite(critical_temp) THEN critical_temp END AS temperature
    FROM material_properties
), listed AS (
    SELECT sample_id, list_value(*COLUMNS('^el_')) AS quantities,
           CASE WHEN isfinite(critical_temp) THEN critical_temp END AS temperature
    FROM material_compositions
)
SELECT sample_id, 'only_in_properties' AS problem FROM stated ANTI JOIN listed USING (sample_id)
UNION ALL
SELECT sample_id, 'only_in_compositions' FROM listed ANTI JOIN stated USING (sample_id)
UNION ALL
SELECT sample_id, 'label_differs' FROM stated JOIN listed USING (sample_id)
WHERE stated.temperature != listed.temperature
UNION ALL
SELECT sample_id, 'label_one_sided' FROM stated JOIN listed USING (sample_id)
WHERE (stated.temperature IS NULL) != (listed.temperature IS NULL)
UNION ALL
SELECT sample_id, 'element_count_differs' FROM stated JOIN listed USING (sample_id)
WHERE len([q FOR q IN quantities IF isfinite(q)]) = len(quantities)
  AND len([q FOR q IN quantities IF q > 0]) != number_of_elements
