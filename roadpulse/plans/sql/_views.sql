manifest AS (
    SELECT file_name, received_at,
           CASE WHEN NOT suffix(file_name, '.csv') THEN 'not_csv'
                WHEN length(file_name) < 14 THEN 'short_name'
                WHEN NOT regexp_full_match(file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}\.csv')
                     OR try_strptime(substr(file_name, 1, 10), '%d-%m-%Y') IS NULL THEN 'bad_date'
           END AS reason
    FROM delivery_files
),
manifest_dated AS (
    SELECT file_name, received_at, reason, reason IS NULL AS accepted,
           CASE WHEN reason IS NULL THEN CAST(try_strptime(substr(file_name, 1, 10), '%d-%m-%Y') AS DATE) END AS situation_date
    FROM manifest
),
header_names AS (
    SELECT file_name, CAST(position AS INTEGER) AS position, raw_name,
           regexp_replace(replace(regexp_replace(raw_name, '[(). ]', '_', 'g'), '%', 'pct'), '[\[\];:{}]', '', 'g') AS clean_name
    FROM (
        SELECT file_name, generate_subscripts(parts, 1) AS position, unnest(parts) AS raw_name
        FROM (SELECT file_name, string_split(header, ',') AS parts FROM delivery_files WHERE header IS NOT NULL)
    )
),
collided AS (
    SELECT DISTINCT file_name FROM (
        SELECT file_name, clean_name, count(*) AS n FROM header_names GROUP BY 1, 2
    ) WHERE n > 1
),
accepted AS (
    SELECT m.file_name, m.received_at, m.situation_date, string_split(f.header, ',') AS raw_names
    FROM manifest_dated m JOIN delivery_files f USING (file_name)
    WHERE m.accepted AND m.file_name NOT IN (SELECT file_name FROM collided)
),
bronze AS (
    SELECT
        CASE WHEN list_contains(raw_names, 'ID') THEN r.id END AS "ID",
        CASE WHEN list_contains(raw_names, 'Source') THEN r.source END AS "Source",
        CASE WHEN list_contains(raw_names, 'Severity') THEN r.severity END AS "Severity",
        CASE WHEN list_contains(raw_names, 'Start_Time') THEN r.start_time END AS "Start_Time",
        CASE WHEN list_contains(raw_names, 'End_Time') THEN r.end_time END AS "End_Time",
        CASE WHEN list_contains(raw_names, 'Start_Lat') THEN r.start_lat END AS "Start_Lat",
        CASE WHEN list_contains(raw_names, 'Start_Lng') THEN r.start_lng END AS "Start_Lng",
        CASE WHEN list_contains(raw_names, 'End_Lat') THEN r.end_lat END AS "End_Lat",
        CASE WHEN list_contains(raw_names, 'End_Lng') THEN r.end_lng END AS "End_Lng",
        CASE WHEN list_contains(raw_names, 'Distance(mi)') THEN r.distance_mi END AS "Distance_mi_",
        CASE WHEN list_contains(raw_names, 'Description') THEN r.description END AS "Description",
        CASE WHEN list_contains(raw_names, 'Street') THEN r.street END AS "Street",
        CASE WHEN list_contains(raw_names, 'City') THEN r.city END AS "City",
        CASE WHEN list_contains(raw_names, 'County') THEN r.county END AS "County",
        CASE WHEN list_contains(raw_names, 'State') THEN r.state END AS "State",
        CASE WHEN list_contains(raw_names, 'Zipcode') THEN r.zipcode END AS "Zipcode",
        CASE WHEN list_contains(raw_names, 'Country') THEN r.country END AS "Country",
        CASE WHEN list_contains(raw_names, 'Timezone') THEN r.timezone END AS "Timezone",
        CASE WHEN list_contains(raw_names, 'Airport_Code') THEN r.airport_code END AS "Airport_Code",
        CASE WHEN list_contains(raw_names, 'Weather_Timestamp') THEN r.weather_timestamp END AS "Weather_Timestamp",
        CASE WHEN list_contains(raw_names, 'Temperature(F)') THEN r.temperature_f END AS "Temperature_F_",
        CASE WHEN list_contains(raw_names, 'Wind_Chill(F)') THEN r.wind_chill_f END AS "Wind_Chill_F_",
        CASE WHEN list_contains(raw_names, 'Humidity(%)') THEN r.humidity_pct END AS "Humidity_pct_",
        CASE WHEN list_contains(raw_names, 'Pressure(in)') THEN r.pressure_in END AS "Pressure_in_",
        CASE WHEN list_contains(raw_names, 'Visibility(mi)') THEN r.visibility_mi END AS "Visibility_mi_",
        CASE WHEN list_contains(raw_names, 'Wind_Direction') THEN r.wind_direction END AS "Wind_Direction",
        CASE WHEN list_contains(raw_names, 'Wind_Speed(mph)') THEN r.wind_speed_mph END AS "Wind_Speed_mph_",
        CASE WHEN list_contains(raw_names, 'Precipitation(in)') THEN r.precipitation_in END AS "Precipitation_in_",
        CASE WHEN list_contains(raw_names, 'Weather_Condition') THEN r.weather_condition END AS "Weather_Condition",
        CASE WHEN list_contains(raw_names, 'Sunrise_Sunset') THEN r.sunrise_sunset END AS "Sunrise_Sunset",
        CASE WHEN list_contains(raw_names, 'Civil_Twilight') THEN r.civil_twilight END AS "Civil_Twilight",
        a.situation_date
    FROM accident_reports r JOIN accepted a ON r.source_file = a.file_name
),
silver_accidents AS (
    SELECT "ID",
           CASE WHEN regexp_full_match(sev, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(sev, '^[+-]?[0-9]+') AS INTEGER) END AS "Severity",
           "Start_Time", "End_Time", "Start_Lat", "Start_Lng", "City", "State", "Country", "Timezone",
           CASE WHEN trim("Distance_mi_") = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(trim("Distance_mi_"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim("Distance_mi_") AS DOUBLE) END AS "Distance_mi_",
           CASE WHEN regexp_matches("Start_Time", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                THEN CAST(try_strptime(substr("Start_Time", 1, 10), '%Y-%m-%d') AS DATE) END AS event_date
    FROM (SELECT *, regexp_replace("Severity", '^[\s\x00-\x1F\x7F]+|[\s\x00-\x1F\x7F]+$', '', 'g') AS sev FROM bronze)
    WHERE "Start_Time" IS NOT NULL AND "End_Time" IS NOT NULL AND "Start_Lat" IS NOT NULL AND "Start_Lng" IS NOT NULL
),
silver_weather AS (
    SELECT "ID",
           CASE WHEN regexp_matches("Start_Time", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                THEN CAST(try_strptime(substr("Start_Time", 1, 10), '%Y-%m-%d') AS DATE) END AS "Start_Time",
           CASE WHEN trim("Temperature_F_") = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(trim("Temperature_F_"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim("Temperature_F_") AS DOUBLE) END AS "Temperature_F_",
           CASE WHEN trim("Humidity_pct_") = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(trim("Humidity_pct_"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim("Humidity_pct_") AS DOUBLE) END AS "Humidity_pct_",
           CASE WHEN trim("Visibility_mi_") = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(trim("Visibility_mi_"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim("Visibility_mi_") AS DOUBLE) END AS "Visibility_mi_",
           CASE WHEN trim("Wind_Speed_mph_") = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(trim("Wind_Speed_mph_"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim("Wind_Speed_mph_") AS DOUBLE) END AS "Wind_Speed_mph_",
           "Weather_Condition"
    FROM bronze
    WHERE "Start_Time" IS NOT NULL AND "Temperature_F_" IS NOT NULL AND "Humidity_pct_" IS NOT NULL
),
accident_weather_join AS (
    SELECT a."ID", a."Severity", a."Start_Time" AS "Start_Time_acc", a."End_Time", a."Start_Lat", a."Start_Lng",
           a."City", a."State", a."Country", a."Timezone", a."Distance_mi_", a.event_date,
           w."Start_Time" AS "Start_Time_weather", w."Temperature_F_", w."Humidity_pct_", w."Visibility_mi_",
           w."Wind_Speed_mph_", w."Weather_Condition"
    FROM silver_accidents a JOIN silver_weather w ON a."ID" = w."ID"
),
calendar_features AS (
    SELECT "ID", event_date,
           CASE WHEN regexp_full_match("Start_Time", '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                THEN CAST(hour(TRY_CAST(replace(substr("Start_Time", 1, 19), 'T', ' ') AS TIMESTAMP)) AS INTEGER) END AS hour,
           CAST(year(event_date) AS INTEGER) AS year,
           CAST(month(event_date) AS INTEGER) AS month,
           CAST(day(event_date) AS INTEGER) AS day,
           dayname(event_date) AS day_of_week,
           coalesce(isodow(event_date) IN (6, 7), false) AS is_weekend,
           date_diff('second',
               CASE WHEN regexp_full_match("Start_Time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                    THEN TRY_CAST(substr("Start_Time", 1, 19) AS TIMESTAMP) END,
               CASE WHEN regexp_full_match("End_Time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                    THEN TRY_CAST(substr("End_Time", 1, 19) AS TIMESTAMP) END) / 60.0 AS duration_min,
           "State", "Severity", "Distance_mi_"
    FROM silver_accidents
),
severity_by_city_day_weather AS (
    SELECT "City", event_date, "Weather_Condition",
           avg("Severity") AS avg_severity, count(*) AS nb_accidents,
           avg("Temperature_F_") AS avg_temp, avg("Humidity_pct_") AS avg_humidity
    FROM accident_weather_join
    GROUP BY 1, 2, 3
    HAVING avg("Severity") IS NOT NULL
),
accidents_by_hour_and_state AS (
    SELECT "State", hour, count(*) AS nb_accidents FROM calendar_features GROUP BY 1, 2
),
weather_impact_on_severity AS (
    SELECT "Weather_Condition", avg("Severity") AS avg_severity, count(*) AS nb_accidents
    FROM accident_weather_join GROUP BY 1 HAVING avg("Severity") IS NOT NULL
),
temporal_analysis_accidents AS (
    SELECT event_date, year, month, day, day_of_week, is_weekend,
           count(*) AS nb_accidents, avg("Severity") AS avg_severity,
           sum("Distance_mi_") AS total_distance, avg(duration_min) AS avg_duration_min
    FROM calendar_features GROUP BY 1, 2, 3, 4, 5, 6
),
training_set AS (
    SELECT a."ID", a."Severity", a."City", a."State", a."Country", a."Timezone",
           w."Temperature_F_", w."Humidity_pct_", w."Visibility_mi_", w."Wind_Speed_mph_"
    FROM silver_accidents a JOIN silver_weather w ON a."ID" = w."ID"
    WHERE a."Severity" IS NOT NULL AND a."City" IS NOT NULL AND a."State" IS NOT NULL
      AND a."Country" IS NOT NULL AND a."Timezone" IS NOT NULL
      AND w."Temperature_F_" IS NOT NULL AND NOT isnan(w."Temperature_F_")
      AND w."Humidity_pct_" IS NOT NULL AND NOT isnan(w."Humidity_pct_")
      AND w."Visibility_mi_" IS NOT NULL AND NOT isnan(w."Visibility_mi_")
      AND w."Wind_Speed_mph_" IS NOT NULL AND NOT isnan(w."Wind_Speed_mph_")
),
train_test_split AS (
    SELECT *, CASE WHEN CAST('0x' || substr(md5('42:' || "ID"), 1, 8) AS UBIGINT) % 100 >= 80 THEN 'test' ELSE 'train' END AS split
    FROM training_set
),
category_index AS (
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value ASC) - 1 AS INTEGER) AS index,
           n_rows
    FROM (
        SELECT column_name, value, count(*) AS n_rows FROM (
            SELECT 'City' AS column_name, "City" AS value FROM train_test_split WHERE split = 'train'
            UNION ALL SELECT 'State', "State" FROM train_test_split WHERE split = 'train'
            UNION ALL SELECT 'Country', "Country" FROM train_test_split WHERE split = 'train'
            UNION ALL SELECT 'Timezone', "Timezone" FROM train_test_split WHERE split = 'train'
        ) GROUP BY 1, 2
    )
),
indexed_split AS (
    SELECT t.*, c.index AS city_idx, s.index AS state_idx, k.index AS country_idx, z.index AS timezone_idx
    FROM train_test_split t
    LEFT JOIN (SELECT value, index FROM category_index WHERE column_name = 'City') c ON t."City" = c.value
    LEFT JOIN (SELECT value, index FROM category_index WHERE column_name = 'State') s ON t."State" = s.value
    LEFT JOIN (SELECT value, index FROM category_index WHERE column_name = 'Country') k ON t."Country" = k.value
    LEFT JOIN (SELECT value, index FROM category_index WHERE column_name = 'Timezone') z ON t."Timezone" = z.value
),
current_incidents AS (
    SELECT * EXCLUDE (place) FROM (
        SELECT *,
            CASE WHEN "ID" IS NULL THEN situation_date ELSE min(situation_date) OVER (PARTITION BY "ID") END AS first_day,
            CASE WHEN "ID" IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY "ID") END AS n_records,
            row_number() OVER (PARTITION BY "ID" ORDER BY situation_date DESC,
                "ID" DESC NULLS LAST, "Source" DESC NULLS LAST, "Severity" DESC NULLS LAST, "Start_Time" DESC NULLS LAST,
                "End_Time" DESC NULLS LAST, "Start_Lat" DESC NULLS LAST, "Start_Lng" DESC NULLS LAST, "End_Lat" DESC NULLS LAST,
                "End_Lng" DESC NULLS LAST, "Distance_mi_" DESC NULLS LAST, "Description" DESC NULLS LAST, "Street" DESC NULLS LAST,
                "City" DESC NULLS LAST, "County" DESC NULLS LAST, "State" DESC NULLS LAST, "Zipcode" DESC NULLS LAST,
                "Country" DESC NULLS LAST, "Timezone" DESC NULLS LAST, "Airport_Code" DESC NULLS LAST, "Weather_Timestamp" DESC NULLS LAST,
                "Temperature_F_" DESC NULLS LAST, "Wind_Chill_F_" DESC NULLS LAST, "Humidity_pct_" DESC NULLS LAST, "Pressure_in_" DESC NULLS LAST,
                "Visibility_mi_" DESC NULLS LAST, "Wind_Direction" DESC NULLS LAST, "Wind_Speed_mph_" DESC NULLS LAST, "Precipitation_in_" DESC NULLS LAST,
                "Weather_Condition" DESC NULLS LAST, "Sunrise_Sunset" DESC NULLS LAST, "Civil_Twilight" DESC NULLS LAST) AS place
        FROM bronze
    ) WHERE "ID" IS NULL OR place = 1
),
incident_times AS (
    SELECT *, CASE WHEN regexp_full_match("Start_Time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                   THEN TRY_CAST(substr("Start_Time", 1, 19) AS TIMESTAMP) END AS started,
              CASE WHEN regexp_full_match("End_Time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                   THEN TRY_CAST(substr("End_Time", 1, 19) AS TIMESTAMP) END AS ended,
              CASE WHEN regexp_matches("Start_Time", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                   THEN CAST(try_strptime(substr("Start_Time", 1, 10), '%Y-%m-%d') AS DATE) END AS event_date,
              CASE WHEN regexp_full_match(regexp_replace("Severity", '^[\s\x00-\x1F\x7F]+|[\s\x00-\x1F\x7F]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(regexp_replace("Severity", '^[\s\x00-\x1F\x7F]+', '', 'g'), '^[+-]?[0-9]+') AS INTEGER) END AS level,
              CASE WHEN regexp_full_match(trim("Start_Lat"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Start_Lat") AS DOUBLE) END AS lat,
              CASE WHEN regexp_full_match(trim("Start_Lng"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Start_Lng") AS DOUBLE) END AS lng
    FROM current_incidents
)
