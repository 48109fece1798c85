SELECT * FROM gold_yearly
