SELECT * FROM bronze WHERE situation_date <= (SELECT max(situation_date) FROM accepted)
