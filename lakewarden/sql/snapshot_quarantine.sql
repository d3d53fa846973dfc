WITH g AS (
  SELECT snapshot_at, sku, ean, asin,
         list_sort(list(DISTINCT ean_qty_per_sku) FILTER (WHERE ean_qty_per_sku IS NOT NULL)) AS qv,
         count(*) FILTER (WHERE ean_qty_per_sku IS NULL) > 0 AS has_null, count(*) AS row_count,
         count(DISTINCT ean_qty_per_sku) + (count(*) FILTER (WHERE ean_qty_per_sku IS NULL) > 0)::INT AS nv
  FROM sku_snapshots GROUP BY snapshot_at, sku, ean, asin
)
SELECT snapshot_at, sku, ean, asin,
       CASE WHEN has_null THEN list_concat([NULL]::INT[], coalesce(qv, [])) ELSE qv END AS qty_values, row_count
FROM g WHERE nv > 1
