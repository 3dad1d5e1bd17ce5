SELECT * FROM weather_impact_on_severity
