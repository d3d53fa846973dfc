SELECT * FROM sku_history WHERE valid_from <= TIMESTAMP '2023-11-15 00:00:00' AND TIMESTAMP '2023-11-15 00:00:00' < valid_to
