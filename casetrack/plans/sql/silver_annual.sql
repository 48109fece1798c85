SELECT * FROM silver_annual
