SELECT * EXCLUDE (material) FROM material_compositions
