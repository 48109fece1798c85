SELECT * FROM bronze_monthly
