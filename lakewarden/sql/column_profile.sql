WITH p AS (
  SELECT 'orders' AS table_name, 'o_orderkey' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("o_orderkey") AS null_count, count(DISTINCT "o_orderkey") AS distinct_count FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_custkey' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("o_custkey") AS null_count, count(DISTINCT "o_custkey") AS distinct_count FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_orderstatus' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("o_orderstatus") AS null_count, count(DISTINCT "o_orderstatus") AS distinct_count FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_totalprice' AS column_name, 3 AS pos, count(*) AS row_count, count(*) - count("o_totalprice") AS null_count, count(DISTINCT "o_totalprice") AS distinct_count FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_orderdate' AS column_name, 4 AS pos, count(*) AS row_count, count(*) - count("o_orderdate") AS null_count, count(DISTINCT "o_orderdate") AS distinct_count FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_orderpriority' AS column_name, 5 AS pos, count(*) AS row_count, count(*) - count("o_orderpriority") AS null_count, count(DISTINCT "o_orderpriority") AS distinct_count FROM orders
)
SELECT table_name, column_name, row_count, null_count, (null_count * 20000 + row_count) // (2 * row_count) / 100.0 AS null_pct,
       distinct_count, null_count = 0 AND distinct_count = row_count AS likely_pk_candidate
FROM p WHERE row_count > 0
