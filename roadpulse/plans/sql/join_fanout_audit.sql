SELECT a."ID", a.n AS n_accident_rows, w.n AS n_weather_rows, a.n * w.n AS n_join_rows
FROM (SELECT "ID", count(*) AS n FROM silver_accidents WHERE "ID" IS NOT NULL GROUP BY 1) a
JOIN (SELECT "ID", count(*) AS n FROM silver_weather WHERE "ID" IS NOT NULL GROUP BY 1) w USING ("ID")
WHERE a.n * w.n > 1
