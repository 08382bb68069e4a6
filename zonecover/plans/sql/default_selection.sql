SELECT map_id, code, n_features FROM searched WHERE position <= 5
