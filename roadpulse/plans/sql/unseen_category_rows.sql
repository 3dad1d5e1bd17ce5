WITH t AS (
    SELECT city_idx IS NULL AS c, state_idx IS NULL AS s, country_idx IS NULL AS k, timezone_idx IS NULL AS z
    FROM indexed_split WHERE split = 'test'
)
SELECT 'City' AS column_name, count(*) FILTER (WHERE c) AS n_rows FROM t
UNION ALL SELECT 'State', count(*) FILTER (WHERE s) FROM t
UNION ALL SELECT 'Country', count(*) FILTER (WHERE k) FROM t
UNION ALL SELECT 'Timezone', count(*) FILTER (WHERE z) FROM t
UNION ALL SELECT 'any', count(*) FILTER (WHERE c OR s OR k OR z) FROM t
