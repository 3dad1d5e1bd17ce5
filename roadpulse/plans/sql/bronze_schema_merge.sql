WITH days AS (SELECT DISTINCT situation_date FROM bronze),
carried AS (
    SELECT DISTINCT a.situation_date, h.clean_name AS column_name
    FROM accepted a JOIN header_names h USING (file_name) JOIN days d USING (situation_date)
),
per_col AS (
    SELECT column_name, min(situation_date) AS first_day, CAST(count(DISTINCT situation_date) AS INTEGER) AS n_days
    FROM carried GROUP BY 1
    UNION ALL
    SELECT 'situation_date', min(situation_date), CAST(count(*) AS INTEGER) FROM days
),
nulls AS (
    UNPIVOT (
        SELECT count(*) FILTER (WHERE "ID" IS NULL) AS "ID", count(*) FILTER (WHERE "Source" IS NULL) AS "Source",
               count(*) FILTER (WHERE "Severity" IS NULL) AS "Severity", count(*) FILTER (WHERE "Start_Time" IS NULL) AS "Start_Time",
               count(*) FILTER (WHERE "End_Time" IS NULL) AS "End_Time", count(*) FILTER (WHERE "Start_Lat" IS NULL) AS "Start_Lat",
               count(*) FILTER (WHERE "Start_Lng" IS NULL) AS "Start_Lng", count(*) FILTER (WHERE "End_Lat" IS NULL) AS "End_Lat",
               count(*) FILTER (WHERE "End_Lng" IS NULL) AS "End_Lng", count(*) FILTER (WHERE "Distance_mi_" IS NULL) AS "Distance_mi_",
               count(*) FILTER (WHERE "Description" IS NULL) AS "Description", count(*) FILTER (WHERE "Street" IS NULL) AS "Street",
               count(*) FILTER (WHERE "City" IS NULL) AS "City", count(*) FILTER (WHERE "County" IS NULL) AS "County",
               count(*) FILTER (WHERE "State" IS NULL) AS "State", count(*) FILTER (WHERE "Zipcode" IS NULL) AS "Zipcode",
               count(*) FILTER (WHERE "Country" IS NULL) AS "Country", count(*) FILTER (WHERE "Timezone" IS NULL) AS "Timezone",
               count(*) FILTER (WHERE "Airport_Code" IS NULL) AS "Airport_Code", count(*) FILTER (WHERE "Weather_Timestamp" IS NULL) AS "Weather_Timestamp",
               count(*) FILTER (WHERE "Temperature_F_" IS NULL) AS "Temperature_F_", count(*) FILTER (WHERE "Wind_Chill_F_" IS NULL) AS "Wind_Chill_F_",
               count(*) FILTER (WHERE "Humidity_pct_" IS NULL) AS "Humidity_pct_", count(*) FILTER (WHERE "Pressure_in_" IS NULL) AS "Pressure_in_",
               count(*) FILTER (WHERE "Visibility_mi_" IS NULL) AS "Visibility_mi_", count(*) FILTER (WHERE "Wind_Direction" IS NULL) AS "Wind_Direction",
               count(*) FILTER (WHERE "Wind_Speed_mph_" IS NULL) AS "Wind_Speed_mph_", count(*) FILTER (WHERE "Precipitation_in_" IS NULL) AS "Precipitation_in_",
               count(*) FILTER (WHERE "Weather_Condition" IS NULL) AS "Weather_Condition", count(*) FILTER (WHERE "Sunrise_Sunset" IS NULL) AS "Sunrise_Sunset",
               count(*) FILTER (WHERE "Civil_Twilight" IS NULL) AS "Civil_Twilight", CAST(0 AS BIGINT) AS situation_date
        FROM bronze
    ) ON COLUMNS(*) INTO NAME column_name VALUE n_null
)
SELECT p.column_name, p.first_day, p.n_days, CAST(n.n_null AS BIGINT) AS n_null
FROM per_col p JOIN nulls n USING (column_name)
