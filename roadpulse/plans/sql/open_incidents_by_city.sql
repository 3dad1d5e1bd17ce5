SELECT "State", "City", open_from, open_to, n_open FROM (
    SELECT "State", "City", moment AS open_from, lead(moment) OVER w AS open_to, CAST(sum(step) OVER w AS BIGINT) AS n_open FROM (
        SELECT "State", "City", moment, sum(step) AS step FROM (
            SELECT "State", "City", started AS moment, 1 AS step FROM incident_times WHERE started < ended
            UNION ALL SELECT "State", "City", ended, -1 FROM incident_times WHERE started < ended
        ) GROUP BY 1, 2, 3 HAVING sum(step) <> 0
    ) WINDOW w AS (PARTITION BY "State", "City" ORDER BY moment)
) WHERE n_open > 0
