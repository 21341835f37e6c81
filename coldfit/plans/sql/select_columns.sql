SELECT sample_id, COLUMNS('_atomic_mass$') FROM material_properties
