SELECT * FROM {training_set} WHERE component_name NOT IN (SELECT component_name FROM non_marketing_components)
