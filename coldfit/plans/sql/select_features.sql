SELECT * EXCLUDE (material_id, critical_temp) FROM material_properties
