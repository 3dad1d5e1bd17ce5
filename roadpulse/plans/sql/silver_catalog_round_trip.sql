SELECT 'silver_accidents' AS table_name, (SELECT count(*) FROM silver_accidents) AS n_rows, 6 AS n_columns
UNION ALL SELECT 'silver_weather', (SELECT count(*) FROM silver_weather), 5
