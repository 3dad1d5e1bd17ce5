WITH copied AS (
    SELECT b.* FROM bronze b,
         range(CASE WHEN b.situation_date = (SELECT max(situation_date) FROM accepted) THEN 1 ELSE 2 END) AS r(i)
),
acc AS (
    SELECT "ID",
           CASE WHEN regexp_full_match(sev, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(sev, '^[+-]?[0-9]+') AS INTEGER) END AS "Severity"
    FROM (SELECT *, regexp_replace("Severity", '^[\s\x00-\x1F\x7F]+|[\s\x00-\x1F\x7F]+$', '', 'g') AS sev FROM copied)
    WHERE "Start_Time" IS NOT NULL AND "End_Time" IS NOT NULL AND "Start_Lat" IS NOT NULL AND "Start_Lng" IS NOT NULL
),
wea AS (
    SELECT "ID", "Weather_Condition" FROM copied
    WHERE "Start_Time" IS NOT NULL AND "Temperature_F_" IS NOT NULL AND "Humidity_pct_" IS NOT NULL
)
SELECT w."Weather_Condition", avg(a."Severity") AS avg_severity, count(*) AS nb_accidents
FROM acc a JOIN wea w ON a."ID" = w."ID"
GROUP BY 1 HAVING avg(a."Severity") IS NOT NULL
