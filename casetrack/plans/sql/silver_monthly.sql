SELECT * FROM silver_monthly
