WITH bad AS (
  SELECT 'customer' AS table_name, 'name_missing' AS rule, count(*) FILTER (c_name IS NULL) AS bad_rows FROM customer
  UNION ALL SELECT 'part', 'name_missing', count(*) FILTER (p_name IS NULL) FROM part
  UNION ALL SELECT 'part', 'bad_price', count(*) FILTER (p_retailprice IS NULL OR isnan(p_retailprice::double) OR p_retailprice < 0) FROM part
  UNION ALL SELECT 'orders', 'unknown_customer',
    count(*) FILTER (o_custkey IS NULL OR o_custkey NOT IN (SELECT c_custkey FROM customer WHERE c_custkey IS NOT NULL)) FROM orders
  UNION ALL SELECT 'orders', 'date_missing', count(*) FILTER (o_orderdate IS NULL) FROM orders
  UNION ALL SELECT 'orders', 'status_missing', count(*) FILTER (o_orderstatus IS NULL) FROM orders
  UNION ALL SELECT 'orders', 'bad_total', count(*) FILTER (o_totalprice IS NULL OR isnan(o_totalprice::double) OR o_totalprice < 0) FROM orders
  UNION ALL SELECT 'lineitem', 'unknown_order',
    count(*) FILTER (l_orderkey IS NULL OR l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderkey IS NOT NULL)) FROM lineitem
  UNION ALL SELECT 'lineitem', 'unknown_product',
    count(*) FILTER (l_partkey IS NULL OR l_partkey NOT IN (SELECT p_partkey FROM part WHERE p_partkey IS NOT NULL)) FROM lineitem
  UNION ALL SELECT 'lineitem', 'bad_quantity', count(*) FILTER (l_quantity IS NULL OR isnan(l_quantity::double) OR l_quantity <= 0) FROM lineitem
  UNION ALL SELECT 'lineitem', 'bad_price', count(*) FILTER (l_extendedprice IS NULL OR isnan(l_extendedprice::double) OR l_extendedprice <= 0) FROM lineitem
)
SELECT table_name, rule, bad_rows, (SELECT sum(bad_rows) = 0 FROM bad) AS loaded FROM bad
