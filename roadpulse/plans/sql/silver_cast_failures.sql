WITH kept_acc AS (
    SELECT "Severity" AS raw_sev, "Distance_mi_" AS raw_dist,
           CASE WHEN regexp_full_match(regexp_replace("Severity", '^[\s\x00-\x1F\x7F]+|[\s\x00-\x1F\x7F]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(regexp_replace("Severity", '^[\s\x00-\x1F\x7F]+|[\s\x00-\x1F\x7F]+$', '', 'g'), '^[+-]?[0-9]+') AS INTEGER) END AS sev,
           CASE WHEN trim("Distance_mi_") = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(trim("Distance_mi_"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim("Distance_mi_") AS DOUBLE) END AS dist
    FROM bronze
    WHERE "Start_Time" IS NOT NULL AND "End_Time" IS NOT NULL AND "Start_Lat" IS NOT NULL AND "Start_Lng" IS NOT NULL
),
kept_wea AS (
    SELECT unnest([
        {'c': 'Temperature_F_', 'raw': "Temperature_F_"},
        {'c': 'Humidity_pct_', 'raw': "Humidity_pct_"},
        {'c': 'Visibility_mi_', 'raw': "Visibility_mi_"},
        {'c': 'Wind_Speed_mph_', 'raw': "Wind_Speed_mph_"}
    ]) AS s
    FROM bronze
    WHERE "Start_Time" IS NOT NULL AND "Temperature_F_" IS NOT NULL AND "Humidity_pct_" IS NOT NULL
),
wea_parsed AS (
    SELECT s.c AS column_name, s.raw AS raw,
           CASE WHEN trim(s.raw) = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(trim(s.raw), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(s.raw) AS DOUBLE) END AS v
    FROM kept_wea
)
SELECT 'silver_accidents' AS table_name, 'Severity' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE raw_sev IS NULL) AS n_raw_null,
       count(*) FILTER (WHERE raw_sev IS NOT NULL AND sev IS NULL) AS n_failed,
       CAST(0 AS BIGINT) AS n_nan
FROM kept_acc
UNION ALL
SELECT 'silver_accidents', 'Distance_mi_', count(*),
       count(*) FILTER (WHERE raw_dist IS NULL),
       count(*) FILTER (WHERE raw_dist IS NOT NULL AND dist IS NULL),
       count(*) FILTER (WHERE isnan(dist))
FROM kept_acc
UNION ALL
SELECT 'silver_weather', column_name, count(*),
       count(*) FILTER (WHERE raw IS NULL),
       count(*) FILTER (WHERE raw IS NOT NULL AND v IS NULL),
       count(*) FILTER (WHERE isnan(v))
FROM wea_parsed GROUP BY column_name
