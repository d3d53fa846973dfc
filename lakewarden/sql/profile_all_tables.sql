-- Exact column profile of every warehouse table, one branch per column.
WITH p AS (
  SELECT 'region' AS table_name, 'r_regionkey' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("r_regionkey") AS null_count, count(DISTINCT "r_regionkey") AS distinct_count FROM region
  UNION ALL SELECT 'region' AS table_name, 'r_name' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("r_name") AS null_count, count(DISTINCT "r_name") AS distinct_count FROM region
  UNION ALL SELECT 'nation' AS table_name, 'n_nationkey' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("n_nationkey") AS null_count, count(DISTINCT "n_nationkey") AS distinct_count FROM nation
  UNION ALL SELECT 'nation' AS table_name, 'n_name' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("n_name") AS null_count, count(DISTINCT "n_name") AS distinct_count FROM nation
  UNION ALL SELECT 'nation' AS table_name, 'n_regionkey' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("n_regionkey") AS null_count, count(DISTINCT "n_regionkey") AS distinct_count FROM nation
  UNION ALL SELECT 'customer' AS table_name, 'c_custkey' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("c_custkey") AS null_count, count(DISTINCT "c_custkey") AS distinct_count FROM customer
  UNION ALL SELECT 'customer' AS table_name, 'c_name' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("c_name") AS null_count, count(DISTINCT "c_name") AS distinct_count FROM customer
  UNION ALL SELECT 'customer' AS table_name, 'c_nationkey' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("c_nationkey") AS null_count, count(DISTINCT "c_nationkey") AS distinct_count FROM customer
  UNION ALL SELECT 'customer' AS table_name, 'c_acctbal' AS column_name, 3 AS pos, count(*) AS row_count, count(*) - count("c_acctbal") AS null_count, count(DISTINCT "c_acctbal") AS distinct_count FROM customer
  UNION ALL SELECT 'customer' AS table_name, 'c_mktsegment' AS column_name, 4 AS pos, count(*) AS row_count, count(*) - count("c_mktsegment") AS null_count, count(DISTINCT "c_mktsegment") AS distinct_count FROM customer
  UNION ALL SELECT 'supplier' AS table_name, 's_suppkey' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("s_suppkey") AS null_count, count(DISTINCT "s_suppkey") AS distinct_count FROM supplier
  UNION ALL SELECT 'supplier' AS table_name, 's_name' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("s_name") AS null_count, count(DISTINCT "s_name") AS distinct_count FROM supplier
  UNION ALL SELECT 'supplier' AS table_name, 's_nationkey' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("s_nationkey") AS null_count, count(DISTINCT "s_nationkey") AS distinct_count FROM supplier
  UNION ALL SELECT 'supplier' AS table_name, 's_acctbal' AS column_name, 3 AS pos, count(*) AS row_count, count(*) - count("s_acctbal") AS null_count, count(DISTINCT "s_acctbal") AS distinct_count FROM supplier
  UNION ALL SELECT 'part' AS table_name, 'p_partkey' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("p_partkey") AS null_count, count(DISTINCT "p_partkey") AS distinct_count FROM part
  UNION ALL SELECT 'part' AS table_name, 'p_name' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("p_name") AS null_count, count(DISTINCT "p_name") AS distinct_count FROM part
  UNION ALL SELECT 'part' AS table_name, 'p_brand' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("p_brand") AS null_count, count(DISTINCT "p_brand") AS distinct_count FROM part
  UNION ALL SELECT 'part' AS table_name, 'p_type' AS column_name, 3 AS pos, count(*) AS row_count, count(*) - count("p_type") AS null_count, count(DISTINCT "p_type") AS distinct_count FROM part
  UNION ALL SELECT 'part' AS table_name, 'p_size' AS column_name, 4 AS pos, count(*) AS row_count, count(*) - count("p_size") AS null_count, count(DISTINCT "p_size") AS distinct_count FROM part
  UNION ALL SELECT 'part' AS table_name, 'p_retailprice' AS column_name, 5 AS pos, count(*) AS row_count, count(*) - count("p_retailprice") AS null_count, count(DISTINCT "p_retailprice") AS distinct_count FROM part
  UNION ALL SELECT 'orders' AS table_name, 'o_orderkey' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("o_orderkey") AS null_count, count(DISTINCT "o_orderkey") AS distinct_count FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_custkey' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("o_custkey") AS null_count, count(DISTINCT "o_custkey") AS distinct_count FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_orderstatus' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("o_orderstatus") AS null_count, count(DISTINCT "o_orderstatus") AS distinct_count FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_totalprice' AS column_name, 3 AS pos, count(*) AS row_count, count(*) - count("o_totalprice") AS null_count, count(DISTINCT "o_totalprice") AS distinct_count FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_orderdate' AS column_name, 4 AS pos, count(*) AS row_count, count(*) - count("o_orderdate") AS null_count, count(DISTINCT "o_orderdate") AS distinct_count FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_orderpriority' AS column_name, 5 AS pos, count(*) AS row_count, count(*) - count("o_orderpriority") AS null_count, count(DISTINCT "o_orderpriority") AS distinct_count FROM orders
  UNION ALL SELECT 'lineitem' AS table_name, 'l_orderkey' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("l_orderkey") AS null_count, count(DISTINCT "l_orderkey") AS distinct_count FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_partkey' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("l_partkey") AS null_count, count(DISTINCT "l_partkey") AS distinct_count FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_suppkey' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("l_suppkey") AS null_count, count(DISTINCT "l_suppkey") AS distinct_count FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_linenumber' AS column_name, 3 AS pos, count(*) AS row_count, count(*) - count("l_linenumber") AS null_count, count(DISTINCT "l_linenumber") AS distinct_count FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_quantity' AS column_name, 4 AS pos, count(*) AS row_count, count(*) - count("l_quantity") AS null_count, count(DISTINCT "l_quantity") AS distinct_count FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_extendedprice' AS column_name, 5 AS pos, count(*) AS row_count, count(*) - count("l_extendedprice") AS null_count, count(DISTINCT "l_extendedprice") AS distinct_count FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_discount' AS column_name, 6 AS pos, count(*) AS row_count, count(*) - count("l_discount") AS null_count, count(DISTINCT "l_discount") AS distinct_count FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_tax' AS column_name, 7 AS pos, count(*) AS row_count, count(*) - count("l_tax") AS null_count, count(DISTINCT "l_tax") AS distinct_count FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_returnflag' AS column_name, 8 AS pos, count(*) AS row_count, count(*) - count("l_returnflag") AS null_count, count(DISTINCT "l_returnflag") AS distinct_count FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_linestatus' AS column_name, 9 AS pos, count(*) AS row_count, count(*) - count("l_linestatus") AS null_count, count(DISTINCT "l_linestatus") AS distinct_count FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_shipdate' AS column_name, 10 AS pos, count(*) AS row_count, count(*) - count("l_shipdate") AS null_count, count(DISTINCT "l_shipdate") AS distinct_count FROM lineitem
  UNION ALL SELECT 'events' AS table_name, 'event_id' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("event_id") AS null_count, count(DISTINCT "event_id") AS distinct_count FROM events
  UNION ALL SELECT 'events' AS table_name, 'ts' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("ts") AS null_count, count(DISTINCT "ts") AS distinct_count FROM events
  UNION ALL SELECT 'events' AS table_name, 'user_id' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("user_id") AS null_count, count(DISTINCT "user_id") AS distinct_count FROM events
  UNION ALL SELECT 'events' AS table_name, 'event_type' AS column_name, 3 AS pos, count(*) AS row_count, count(*) - count("event_type") AS null_count, count(DISTINCT "event_type") AS distinct_count FROM events
  UNION ALL SELECT 'events' AS table_name, 'value' AS column_name, 4 AS pos, count(*) AS row_count, count(*) - count("value") AS null_count, count(DISTINCT "value") AS distinct_count FROM events
  UNION ALL SELECT 'events' AS table_name, 'props' AS column_name, 5 AS pos, count(*) AS row_count, count(*) - count("props") AS null_count, count(DISTINCT "props") AS distinct_count FROM events
  UNION ALL SELECT 'documents' AS table_name, 'doc_id' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("doc_id") AS null_count, count(DISTINCT "doc_id") AS distinct_count FROM documents
  UNION ALL SELECT 'documents' AS table_name, 'text' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("text") AS null_count, count(DISTINCT "text") AS distinct_count FROM documents
  UNION ALL SELECT 'documents' AS table_name, 'lang' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("lang") AS null_count, count(DISTINCT "lang") AS distinct_count FROM documents
  UNION ALL SELECT 'documents' AS table_name, 'source' AS column_name, 3 AS pos, count(*) AS row_count, count(*) - count("source") AS null_count, count(DISTINCT "source") AS distinct_count FROM documents
  UNION ALL SELECT 'documents' AS table_name, 'n_chars' AS column_name, 4 AS pos, count(*) AS row_count, count(*) - count("n_chars") AS null_count, count(DISTINCT "n_chars") AS distinct_count FROM documents
  UNION ALL SELECT 'embeddings' AS table_name, 'vec_id' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("vec_id") AS null_count, count(DISTINCT "vec_id") AS distinct_count FROM embeddings
  UNION ALL SELECT 'embeddings' AS table_name, 'embedding' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("embedding") AS null_count, count(DISTINCT "embedding") AS distinct_count FROM embeddings
  UNION ALL SELECT 'embeddings' AS table_name, 'label' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("label") AS null_count, count(DISTINCT "label") AS distinct_count FROM embeddings
  UNION ALL SELECT 'pages' AS table_name, 'page_id' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("page_id") AS null_count, count(DISTINCT "page_id") AS distinct_count FROM pages
  UNION ALL SELECT 'pages' AS table_name, 'url' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("url") AS null_count, count(DISTINCT "url") AS distinct_count FROM pages
  UNION ALL SELECT 'pages' AS table_name, 'html' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("html") AS null_count, count(DISTINCT "html") AS distinct_count FROM pages
  UNION ALL SELECT 'benchmark' AS table_name, 'item_id' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("item_id") AS null_count, count(DISTINCT "item_id") AS distinct_count FROM benchmark
  UNION ALL SELECT 'benchmark' AS table_name, 'text' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("text") AS null_count, count(DISTINCT "text") AS distinct_count FROM benchmark
  UNION ALL SELECT 'labels' AS table_name, 'doc_id' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("doc_id") AS null_count, count(DISTINCT "doc_id") AS distinct_count FROM labels
  UNION ALL SELECT 'labels' AS table_name, 'quality' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("quality") AS null_count, count(DISTINCT "quality") AS distinct_count FROM labels
  UNION ALL SELECT 'labels' AS table_name, 'toxic' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("toxic") AS null_count, count(DISTINCT "toxic") AS distinct_count FROM labels
  UNION ALL SELECT 'conversations' AS table_name, 'conv_id' AS column_name, 0 AS pos, count(*) AS row_count, count(*) - count("conv_id") AS null_count, count(DISTINCT "conv_id") AS distinct_count FROM conversations
  UNION ALL SELECT 'conversations' AS table_name, 'turn' AS column_name, 1 AS pos, count(*) AS row_count, count(*) - count("turn") AS null_count, count(DISTINCT "turn") AS distinct_count FROM conversations
  UNION ALL SELECT 'conversations' AS table_name, 'role' AS column_name, 2 AS pos, count(*) AS row_count, count(*) - count("role") AS null_count, count(DISTINCT "role") AS distinct_count FROM conversations
  UNION ALL SELECT 'conversations' AS table_name, 'text' AS column_name, 3 AS pos, count(*) AS row_count, count(*) - count("text") AS null_count, count(DISTINCT "text") AS distinct_count FROM conversations
)
SELECT table_name, column_name, row_count, null_count, (null_count * 20000 + row_count) // (2 * row_count) / 100.0 AS null_pct,
       distinct_count, null_count = 0 AND distinct_count = row_count AS likely_pk_candidate
FROM p WHERE row_count > 0
