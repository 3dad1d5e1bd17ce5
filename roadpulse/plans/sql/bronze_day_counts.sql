SELECT situation_date, count(*) AS n_rows, count(DISTINCT "ID") AS n_ids,
       count(*) FILTER (WHERE "ID" IS NULL) AS n_null_ids,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(substr("Start_Time", 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                    THEN CAST(try_strptime(substr("Start_Time", 1, 10), '%Y-%m-%d') AS DATE) END) < situation_date) AS late_rows
FROM bronze GROUP BY 1
