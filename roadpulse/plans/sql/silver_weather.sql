SELECT * FROM silver_weather
