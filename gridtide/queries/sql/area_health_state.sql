SELECT * FROM area_states
