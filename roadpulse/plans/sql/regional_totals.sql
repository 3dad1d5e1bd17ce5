SELECT CASE grouping(a."Country", a."State", a."City") WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS level,
    a."Country", a."State", a."City", count(*) AS nb_accidents, count(DISTINCT a."ID") AS n_incidents,
    avg(a."Severity") AS avg_severity, avg(date_diff('second',
        CASE WHEN regexp_full_match(a."Start_Time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
             THEN TRY_CAST(substr(a."Start_Time", 1, 19) AS TIMESTAMP) END,
        CASE WHEN regexp_full_match(a."End_Time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
             THEN TRY_CAST(substr(a."End_Time", 1, 19) AS TIMESTAMP) END) / 60.0) AS avg_duration_min
FROM silver_accidents a GROUP BY ROLLUP (a."Country", a."State", a."City") HAVING count(*) > 0
