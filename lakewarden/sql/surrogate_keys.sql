SELECT sku, ean, asin,
       (SELECT coalesce(max(surrogate_key), 0) FROM sku_history) + row_number() OVER (ORDER BY sku NULLS FIRST, ean NULLS FIRST, asin NULLS FIRST) AS surrogate_key
FROM (SELECT DISTINCT sku, ean, asin FROM sku_snapshots)
