SELECT 'severity_by_city_day_weather' AS mart_name, (SELECT count(*) FROM severity_by_city_day_weather) AS n_groups,
       (SELECT CAST(sum(nb_accidents) AS BIGINT) FROM severity_by_city_day_weather) AS sum_nb_accidents,
       (SELECT count(*) FROM accident_weather_join) AS source_rows
UNION ALL
SELECT 'accidents_by_hour_and_state', (SELECT count(*) FROM accidents_by_hour_and_state),
       (SELECT CAST(sum(nb_accidents) AS BIGINT) FROM accidents_by_hour_and_state), (SELECT count(*) FROM silver_accidents)
UNION ALL
SELECT 'weather_impact_on_severity', (SELECT count(*) FROM weather_impact_on_severity),
       (SELECT CAST(sum(nb_accidents) AS BIGINT) FROM weather_impact_on_severity), (SELECT count(*) FROM accident_weather_join)
UNION ALL
SELECT 'temporal_analysis_accidents', (SELECT count(*) FROM temporal_analysis_accidents),
       (SELECT CAST(sum(nb_accidents) AS BIGINT) FROM temporal_analysis_accidents), (SELECT count(*) FROM silver_accidents)
