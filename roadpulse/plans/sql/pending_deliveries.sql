WITH latest AS (
    SELECT situation_date, arg_max(status, attempt_id) AS status FROM landed_days GROUP BY 1
),
judged AS (
    SELECT a.file_name, a.situation_date,
           CASE WHEN a.situation_date = (SELECT max(situation_date) FROM accepted) THEN 'newest'
                WHEN l.situation_date IS NULL THEN 'not_attempted'
                WHEN l.status = 'committed' THEN NULL
                WHEN l.status = 'failed' THEN 'failed'
                WHEN l.status IS NULL THEN 'interrupted'
                ELSE 'failed' END AS reason
    FROM accepted a LEFT JOIN latest l USING (situation_date)
)
SELECT * FROM judged WHERE reason IS NOT NULL
