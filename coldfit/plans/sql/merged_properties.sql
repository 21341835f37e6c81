SELECT * EXCLUDE (age),
       CASE WHEN sample_id IN (SELECT sample_id FROM material_properties) THEN 'updated' ELSE 'inserted' END AS outcome
FROM delivered_properties
WHERE age = 1
UNION ALL
SELECT sample_id, material_id,
       list_value(*COLUMNS(* EXCLUDE (sample_id, material_id, critical_temp))),
       critical_temp,
       'kept'
FROM material_properties
WHERE sample_id NOT IN (SELECT sample_id FROM delivered_properties)
