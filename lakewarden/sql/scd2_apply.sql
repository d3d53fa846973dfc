WITH rows AS (
  SELECT DISTINCT sku, ean, asin, ean_qty_per_sku FROM sku_snapshots WHERE snapshot_at = TIMESTAMP '2024-01-01 06:00:00'
), conflicted AS (
  SELECT sku, ean, asin FROM rows GROUP BY ALL HAVING count(*) > 1
), src AS (
  SELECT r.* FROM rows r WHERE NOT EXISTS (SELECT 1 FROM conflicted c
    WHERE c.sku IS NOT DISTINCT FROM r.sku AND c.ean IS NOT DISTINCT FROM r.ean AND c.asin IS NOT DISTINCT FROM r.asin)
), cur AS (SELECT * FROM sku_history WHERE is_current
), closing AS (
  SELECT h.surrogate_key FROM cur h JOIN src s
    ON h.sku IS NOT DISTINCT FROM s.sku AND h.ean IS NOT DISTINCT FROM s.ean AND h.asin IS NOT DISTINCT FROM s.asin
  WHERE h.ean_qty_per_sku IS DISTINCT FROM s.ean_qty_per_sku
), expired AS (
  SELECT surrogate_key, sku, ean, asin, ean_qty_per_sku, valid_from,
         CASE WHEN surrogate_key IN (SELECT surrogate_key FROM closing) THEN TIMESTAMP '2024-01-01 06:00:00' ELSE valid_to END AS valid_to,
         CASE WHEN surrogate_key IN (SELECT surrogate_key FROM closing) THEN false ELSE is_current END AS is_current
  FROM sku_history
), fresh AS (
  SELECT s.* FROM src s WHERE NOT EXISTS (SELECT 1 FROM cur h
    WHERE h.sku IS NOT DISTINCT FROM s.sku AND h.ean IS NOT DISTINCT FROM s.ean AND h.asin IS NOT DISTINCT FROM s.asin
      AND h.ean_qty_per_sku IS NOT DISTINCT FROM s.ean_qty_per_sku)
), added AS (
  SELECT (SELECT coalesce(max(surrogate_key), 0) FROM sku_history) + row_number() OVER (ORDER BY sku NULLS FIRST, ean NULLS FIRST, asin NULLS FIRST) AS surrogate_key,
         sku, ean, asin, ean_qty_per_sku, TIMESTAMP '2024-01-01 06:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to, true AS is_current
  FROM fresh
)
SELECT * FROM expired UNION ALL SELECT * FROM added
