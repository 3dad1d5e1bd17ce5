SELECT * FROM (
    SELECT row_number() OVER (ORDER BY event_date ASC NULLS LAST) AS position, *
    FROM temporal_analysis_accidents
) WHERE position BETWEEN 1 AND 10
