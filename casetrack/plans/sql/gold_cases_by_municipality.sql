SELECT * FROM gold_overall
