SELECT * FROM bronze_names
