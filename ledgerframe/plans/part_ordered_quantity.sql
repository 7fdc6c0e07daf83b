SELECT p.p_partkey, p.p_name, coalesce(sum(l.l_quantity), 0) AS ordered_quantity, count(l.l_partkey) AS order_lines
FROM part p LEFT JOIN lineitem l ON l.l_partkey = p.p_partkey
GROUP BY p.p_partkey, p.p_name
