SELECT mart, (position - 1) // 100 + 1 AS page, position, "City", event_date, "Weather_Condition", "State", hour, year, month, day,
    day_of_week, is_weekend, nb_accidents, avg_severity, avg_temp, avg_humidity, total_distance, avg_duration_min
FROM (
    SELECT 'severity_by_city_day_weather' AS mart, row_number() OVER (ORDER BY "City" ASC NULLS LAST, event_date ASC NULLS LAST, "Weather_Condition" ASC NULLS LAST) AS position, * FROM severity_by_city_day_weather
    UNION ALL BY NAME
    SELECT 'accidents_by_hour_and_state' AS mart, row_number() OVER (ORDER BY "State" ASC NULLS LAST, hour ASC NULLS LAST) AS position, * FROM accidents_by_hour_and_state
    UNION ALL BY NAME
    SELECT 'weather_impact_on_severity' AS mart, row_number() OVER (ORDER BY "Weather_Condition" ASC NULLS LAST) AS position, * FROM weather_impact_on_severity
    UNION ALL BY NAME
    SELECT 'temporal_analysis_accidents' AS mart, row_number() OVER (ORDER BY event_date ASC NULLS LAST) AS position, * FROM temporal_analysis_accidents
)
