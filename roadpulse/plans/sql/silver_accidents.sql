SELECT * FROM silver_accidents
