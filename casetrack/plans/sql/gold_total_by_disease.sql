SELECT * FROM gold_totals
