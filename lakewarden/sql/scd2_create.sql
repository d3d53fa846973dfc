SELECT * FROM sku_history
