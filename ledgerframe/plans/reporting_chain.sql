WITH RECURSIVE walk(employee_id, node, depth) AS (
  SELECT employee_id, employee_id, 0 FROM staff
  UNION ALL
  SELECT w.employee_id, s.manager_id, w.depth + 1
  FROM walk w JOIN staff s ON s.employee_id = w.node
  WHERE s.manager_id IN (SELECT employee_id FROM staff)
    AND w.depth < (SELECT count(*) FROM staff)
), ends AS (
  SELECT employee_id, arg_max(node, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY employee_id
)
SELECT e.employee_id,
       CASE WHEN e.depth < (SELECT count(*) FROM staff) THEN e.root_id END AS root_id,
       CASE WHEN e.depth < (SELECT count(*) FROM staff) THEN e.depth END AS depth
FROM ends e
