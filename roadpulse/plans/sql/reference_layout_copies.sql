SELECT situation_date, CAST(CASE WHEN situation_date = (SELECT max(situation_date) FROM accepted) THEN 1 ELSE 2 END AS INTEGER) AS copies,
       count(*) * CASE WHEN situation_date = (SELECT max(situation_date) FROM accepted) THEN 1 ELSE 2 END AS n_rows
FROM bronze GROUP BY 1
