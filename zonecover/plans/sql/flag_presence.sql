SELECT map_id, feature_id, code, present FROM flagged
