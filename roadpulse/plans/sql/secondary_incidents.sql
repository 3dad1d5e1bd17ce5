WITH placed AS (
    SELECT * FROM incident_times WHERE "ID" IS NOT NULL AND started IS NOT NULL AND ended IS NOT NULL
        AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
)
SELECT "ID", "primary_ID", miles, lag_min FROM (
    SELECT *, row_number() OVER (PARTITION BY "ID" ORDER BY miles, lag_min, "primary_ID") AS place FROM (
        SELECT b."ID", a."ID" AS "primary_ID", date_diff('second', a.started, b.started) / 60.0 AS lag_min,
            round(2 * 3958.8 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
                + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2))), 4) AS miles
        FROM placed a JOIN placed b ON a.started < b.started AND b.started < a.ended AND abs(a.lat - b.lat) < 0.02
    ) WHERE miles <= 1
) WHERE place = 1
