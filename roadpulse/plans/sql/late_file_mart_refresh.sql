WITH kept AS (
    SELECT situation_date,
           CASE WHEN regexp_matches("Start_Time", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                THEN CAST(try_strptime(substr("Start_Time", 1, 10), '%Y-%m-%d') AS DATE) END AS event_date
    FROM bronze
    WHERE "Start_Time" IS NOT NULL AND "End_Time" IS NOT NULL AND "Start_Lat" IS NOT NULL AND "Start_Lng" IS NOT NULL
),
late AS (SELECT situation_date FROM accepted WHERE file_name = '14-01-2024.csv'),
after AS (SELECT event_date, count(*) AS n FROM kept GROUP BY 1),
before AS (SELECT event_date, count(*) AS n FROM kept WHERE situation_date NOT IN (SELECT situation_date FROM late) GROUP BY 1)
SELECT coalesce(a.event_date, b.event_date) AS event_date, coalesce(b.n, 0) AS nb_before, coalesce(a.n, 0) AS nb_after
FROM after a FULL OUTER JOIN before b ON a.event_date IS NOT DISTINCT FROM b.event_date
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)
