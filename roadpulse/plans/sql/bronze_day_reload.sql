SELECT situation_date, count(*) AS n_rows FROM bronze GROUP BY 1
