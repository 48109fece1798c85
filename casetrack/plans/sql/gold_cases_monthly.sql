SELECT * FROM gold_monthly
