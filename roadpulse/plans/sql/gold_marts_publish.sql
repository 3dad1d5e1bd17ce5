SELECT 'dmAcc_severity_by_city_day_weather' AS table_name, 'written' AS status, (SELECT count(*) FROM severity_by_city_day_weather) AS n_rows
UNION ALL SELECT 'dmAcc_accidents_by_hour_and_state', 'written', (SELECT count(*) FROM accidents_by_hour_and_state)
UNION ALL SELECT 'dmAcc_weather_impact_on_severity', 'written', (SELECT count(*) FROM weather_impact_on_severity)
UNION ALL SELECT 'dmAcc_temporal_analysis_accidents', 'written', (SELECT count(*) FROM temporal_analysis_accidents)
