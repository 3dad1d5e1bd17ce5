SELECT c."State", "City", nb_accidents, avg_severity,
    rank() OVER (PARTITION BY c."State" ORDER BY nb_accidents DESC) AS city_rank, state_accidents, state_rank
FROM (SELECT "State", "City", count(*) AS nb_accidents, avg("Severity") AS avg_severity FROM silver_accidents GROUP BY 1, 2) c
JOIN (
    SELECT "State", count(*) AS state_accidents, rank() OVER (ORDER BY count(*) DESC) AS state_rank
    FROM silver_accidents GROUP BY 1
) s ON c."State" IS NOT DISTINCT FROM s."State"
