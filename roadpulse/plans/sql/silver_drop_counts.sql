SELECT 'silver_accidents' AS table_name, (SELECT count(*) FROM bronze) AS n_bronze, (SELECT count(*) FROM silver_accidents) AS n_kept,
       (SELECT count(*) FROM bronze) - (SELECT count(*) FROM silver_accidents) AS n_dropped
UNION ALL
SELECT 'silver_weather', (SELECT count(*) FROM bronze), (SELECT count(*) FROM silver_weather),
       (SELECT count(*) FROM bronze) - (SELECT count(*) FROM silver_weather)
