SELECT * FROM accidents_by_hour_and_state
