SELECT * FROM (
    SELECT "ID", count(*) AS n_rows, count(DISTINCT situation_date) AS n_deliveries,
           min(situation_date) AS first_delivery, max(situation_date) AS last_delivery,
           count(DISTINCT "Severity") AS n_severity_values, count(DISTINCT "End_Time") AS n_end_time_values,
           count(DISTINCT "Severity") > 1 OR count(DISTINCT "End_Time") > 1 AS revised
    FROM bronze WHERE "ID" IS NOT NULL GROUP BY 1
) WHERE n_deliveries > 1
