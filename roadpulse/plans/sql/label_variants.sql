WITH spelled AS (
    SELECT column_name, value, count(*) AS n FROM (
        SELECT 'City' AS column_name, "City" AS value FROM silver_accidents
        UNION ALL SELECT 'Weather_Condition', "Weather_Condition" FROM silver_weather
    ) WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, lower(trim(value)) AS normalized, list_sort(list(value)) AS variants,
       CAST(count(*) AS INTEGER) AS n_variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM spelled GROUP BY 1, 2 HAVING count(*) > 1
