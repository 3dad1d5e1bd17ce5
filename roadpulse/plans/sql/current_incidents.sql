SELECT * FROM current_incidents
