WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(situation_date), max(situation_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM bronze
),
counted AS (
    SELECT "State", event_date, count(*) AS n FROM incident_times WHERE event_date IN (SELECT event_date FROM calendar) GROUP BY 1, 2
),
days AS (
    SELECT s."State", c.event_date, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT "State" FROM counted) s CROSS JOIN calendar c
    LEFT JOIN counted k ON k."State" IS NOT DISTINCT FROM s."State" AND k.event_date = c.event_date
)
SELECT "State", event_date, n_incidents, expected, spread FROM (
    SELECT any_value(d."State") AS "State", d.event_date, any_value(d.n) AS n_incidents, median(o.n) AS expected, mad(o.n) AS spread
    FROM days d JOIN days o ON d."State" IS NOT DISTINCT FROM o."State" AND d.event_date <> o.event_date
        AND abs(d.event_date - o.event_date) <= 56 AND (d.event_date - o.event_date) % 7 = 0
    GROUP BY d."State", d.event_date
) WHERE abs(n_incidents - expected) > 5 * greatest(spread, 1)
