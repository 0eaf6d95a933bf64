SELECT * FROM {training_set} WHERE component_display_name[1:2] <> 'A+' AND COLUMNS(*) IS NOT NULL
