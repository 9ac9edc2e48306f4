SELECT dimension, entity_id, entity_name, hierarchy, file_name AS first_file,
       count(DISTINCT (entity_name, hierarchy)) OVER (PARTITION BY dimension, entity_id) AS variants
FROM ${export_offers}
QUALIFY 1 = row_number() OVER (
    PARTITION BY dimension, entity_id ORDER BY file_name, entity_name, hierarchy
)
