SELECT * FROM {hand_made_population} INTERSECT SELECT * FROM {marketing_population}
