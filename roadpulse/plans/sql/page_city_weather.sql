SELECT * FROM (
    SELECT row_number() OVER (ORDER BY "City" ASC NULLS LAST, event_date ASC NULLS LAST, "Weather_Condition" ASC NULLS LAST) AS position, *
    FROM severity_by_city_day_weather
) WHERE position BETWEEN 1 AND 10
