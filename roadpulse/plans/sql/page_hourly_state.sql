SELECT * FROM (
    SELECT row_number() OVER (ORDER BY "State" ASC NULLS LAST, hour ASC NULLS LAST) AS position, *
    FROM accidents_by_hour_and_state
) WHERE position BETWEEN 1 AND 10
