SELECT * FROM (
    SELECT row_number() OVER (ORDER BY "Weather_Condition" ASC NULLS LAST) AS position, *
    FROM weather_impact_on_severity
) WHERE position BETWEEN 1 AND 10
