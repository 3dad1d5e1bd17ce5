SELECT 'bronze' AS dataset, (SELECT count(*) FROM bronze) AS n_rows
UNION ALL SELECT 'silver_accidents', (SELECT count(*) FROM silver_accidents)
UNION ALL SELECT 'silver_weather', (SELECT count(*) FROM silver_weather)
UNION ALL SELECT 'accident_weather_join', (SELECT count(*) FROM accident_weather_join)
UNION ALL SELECT 'severity_by_city_day_weather', (SELECT count(*) FROM severity_by_city_day_weather)
UNION ALL SELECT 'accidents_by_hour_and_state', (SELECT count(*) FROM accidents_by_hour_and_state)
UNION ALL SELECT 'weather_impact_on_severity', (SELECT count(*) FROM weather_impact_on_severity)
UNION ALL SELECT 'temporal_analysis_accidents', (SELECT count(*) FROM temporal_analysis_accidents)
UNION ALL SELECT 'training_set', (SELECT count(*) FROM training_set)
UNION ALL SELECT 'train', (SELECT count(*) FROM train_test_split WHERE split = 'train')
UNION ALL SELECT 'test', (SELECT count(*) FROM train_test_split WHERE split = 'test')
