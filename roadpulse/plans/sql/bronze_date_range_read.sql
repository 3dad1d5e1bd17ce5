SELECT * FROM bronze WHERE situation_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
