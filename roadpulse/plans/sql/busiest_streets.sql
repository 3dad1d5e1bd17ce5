SELECT "State", "City", "Street", street_rank, n_incidents, avg_severity FROM (
    SELECT *, rank() OVER (PARTITION BY "State" ORDER BY n_incidents DESC) AS street_rank FROM (
        SELECT "State", "City", "Street", count(*) AS n_incidents, avg(level) AS avg_severity
        FROM incident_times WHERE "Street" IS NOT NULL GROUP BY 1, 2, 3
    )
) WHERE street_rank <= 10
