SELECT sample_id, list_value(*COLUMNS('^el_')) AS features FROM material_compositions
