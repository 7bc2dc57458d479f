SELECT * FROM floored_grids
