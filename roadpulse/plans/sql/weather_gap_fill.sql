WITH readings AS (
    SELECT row_number() OVER () AS record, "ID", "Airport_Code",
        CASE WHEN regexp_full_match("Weather_Timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
             THEN TRY_CAST(substr("Weather_Timestamp", 1, 19) AS TIMESTAMP) END AS observed_at,
        CASE WHEN regexp_full_match(trim("Temperature_F_"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Temperature_F_") AS DOUBLE) END AS "Temperature_F_",
        CASE WHEN regexp_full_match(trim("Humidity_pct_"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Humidity_pct_") AS DOUBLE) END AS "Humidity_pct_",
        CASE WHEN regexp_full_match(trim("Visibility_mi_"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Visibility_mi_") AS DOUBLE) END AS "Visibility_mi_",
        CASE WHEN regexp_full_match(trim("Wind_Speed_mph_"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Wind_Speed_mph_") AS DOUBLE) END AS "Wind_Speed_mph_"
    FROM bronze
),
donors AS (
    SELECT r.record, d.observed_at AS donor_at, d."Temperature_F_" AS d0, d."Humidity_pct_" AS d1, d."Visibility_mi_" AS d2, d."Wind_Speed_mph_" AS d3
    FROM readings r JOIN readings d ON r."Airport_Code" = d."Airport_Code" AND d.observed_at <= r.observed_at
    WHERE d."Temperature_F_" IS NOT NULL AND d."Humidity_pct_" IS NOT NULL AND d."Visibility_mi_" IS NOT NULL AND d."Wind_Speed_mph_" IS NOT NULL AND (r."Temperature_F_" IS NULL OR r."Humidity_pct_" IS NULL OR r."Visibility_mi_" IS NULL OR r."Wind_Speed_mph_" IS NULL)
    QUALIFY row_number() OVER (PARTITION BY r.record ORDER BY d.observed_at DESC, d."Temperature_F_" DESC, d."Humidity_pct_" DESC, d."Visibility_mi_" DESC, d."Wind_Speed_mph_" DESC) = 1
)
SELECT "ID", "Airport_Code", observed_at, coalesce("Temperature_F_", d0) AS "Temperature_F_", coalesce("Humidity_pct_", d1) AS "Humidity_pct_", coalesce("Visibility_mi_", d2) AS "Visibility_mi_", coalesce("Wind_Speed_mph_", d3) AS "Wind_Speed_mph_",
    date_diff('second', donor_at, observed_at) AS donor_age_s
FROM readings LEFT JOIN donors USING (record)
