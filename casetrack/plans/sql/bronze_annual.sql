SELECT * FROM bronze_annual
