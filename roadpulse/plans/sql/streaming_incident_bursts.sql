SELECT "State", "City", hour_start, situation_date AS alert_day, n_incidents FROM (
    SELECT *, row_number() OVER (PARTITION BY "State", "City", hour_start ORDER BY received_at, file_name) AS place FROM (
        SELECT "State", "City", hour_start, received_at, file_name, situation_date,
               CAST(sum(count(*)) OVER (PARTITION BY "State", "City", hour_start ORDER BY received_at, file_name) AS BIGINT) AS n_incidents
        FROM (
            SELECT *, row_number() OVER (PARTITION BY "State", "City", hour_start, "ID" ORDER BY received_at, file_name) AS seen FROM (
                SELECT b."State", b."City", b."ID", a.received_at, a.file_name, a.situation_date,
                       CASE WHEN regexp_full_match(b."Start_Time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                            THEN date_trunc('hour', TRY_CAST(substr(b."Start_Time", 1, 19) AS TIMESTAMP)) END AS hour_start
                FROM bronze b JOIN accepted a USING (situation_date)
            ) WHERE hour_start IS NOT NULL
        ) WHERE seen = 1 OR "ID" IS NULL
        GROUP BY 1, 2, 3, 4, 5, 6
    ) WHERE n_incidents >= 3
) WHERE place = 1
