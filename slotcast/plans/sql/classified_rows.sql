SELECT *, round_even(prediction, 0)::BIGINT AS predicted FROM {scored_rows} WHERE learning_type = 'classification'
