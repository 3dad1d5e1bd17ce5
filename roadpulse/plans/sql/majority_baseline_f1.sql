WITH majority AS (
    SELECT "Severity" AS m FROM train_test_split WHERE split = 'train'
    GROUP BY 1 ORDER BY count(*) DESC, "Severity" ASC LIMIT 1
),
scored AS (
    SELECT "Severity" AS y FROM indexed_split
    WHERE split = 'test' AND city_idx IS NOT NULL AND state_idx IS NOT NULL AND country_idx IS NOT NULL AND timezone_idx IS NOT NULL
),
n AS (SELECT count(*) AS total, count(*) FILTER (WHERE y = (SELECT m FROM majority)) AS hits FROM scored)
SELECT CAST((SELECT m FROM majority) AS INTEGER) AS majority_class, total AS n_scored,
       CASE WHEN total = 0 THEN NULL
            ELSE (hits * 1.0 / total) * CASE WHEN hits = 0 THEN 0.0
                                             ELSE 2 * (hits * 1.0 / total) * 1.0 / ((hits * 1.0 / total) + 1.0) END END AS f1
FROM n
