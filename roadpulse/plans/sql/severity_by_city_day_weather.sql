SELECT * FROM severity_by_city_day_weather
