SELECT "State", "City", "Street", min(started) AS chain_start, max(started) AS chain_end, count(*) AS n_incidents, max(level) AS max_severity
FROM (
    SELECT *, sum(new) OVER (PARTITION BY "State", "City", "Street" ORDER BY started ROWS UNBOUNDED PRECEDING) AS chain FROM (
        SELECT *, CASE WHEN date_diff('second', lag(started) OVER (PARTITION BY "State", "City", "Street" ORDER BY started), started) <= 7200 THEN 0 ELSE 1 END AS new
        FROM incident_times WHERE "Street" IS NOT NULL AND started IS NOT NULL
    )
) GROUP BY "State", "City", "Street", chain HAVING count(*) > 1
