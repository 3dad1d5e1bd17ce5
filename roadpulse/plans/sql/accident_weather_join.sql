SELECT * FROM accident_weather_join
