SELECT sample_id, material_id,
       list_value(*COLUMNS(* EXCLUDE (sample_id, material_id, critical_temp))) AS features,
       critical_temp
FROM material_properties
ORDER BY sample_id
LIMIT 20
