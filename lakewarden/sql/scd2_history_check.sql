WITH o AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY sku, ean, asin ORDER BY valid_from, surrogate_key) AS nxt FROM sku_history
), k AS (
  SELECT sku, ean, asin, sum(is_current::INT) AS c, sum((nxt IS NOT NULL AND valid_to > nxt)::INT) AS o,
         sum((nxt IS NOT NULL AND valid_to < nxt)::INT) AS g, sum((valid_to <= valid_from)::INT) AS b,
         sum((is_current <> (valid_to = TIMESTAMP '9999-12-31 00:00:00'))::INT) AS f
  FROM o GROUP BY ALL
)
SELECT sku, ean, asin, 'multiple_current' AS issue, c::BIGINT AS occurrences FROM k WHERE c > 1
UNION ALL SELECT sku, ean, asin, 'overlap', o::BIGINT FROM k WHERE o > 0
UNION ALL SELECT sku, ean, asin, 'gap', g::BIGINT FROM k WHERE g > 0
UNION ALL SELECT sku, ean, asin, 'bad_interval', b::BIGINT FROM k WHERE b > 0
UNION ALL SELECT sku, ean, asin, 'open_flag', f::BIGINT FROM k WHERE f > 0
