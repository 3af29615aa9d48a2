SELECT * EXCLUDE (in_period) FROM landed_swells WHERE in_period
