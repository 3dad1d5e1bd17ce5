SELECT 'silver.silver_accidents' AS table_name, (SELECT count(*) FROM silver_accidents) AS n_rows
UNION ALL SELECT 'silver.silver_weather', (SELECT count(*) FROM silver_weather)
