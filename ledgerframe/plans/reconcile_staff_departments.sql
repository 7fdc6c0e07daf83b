SELECT 'staff_only' AS side, s.employee_id, s.dept_id
FROM staff s WHERE s.dept_id IS NULL OR s.dept_id NOT IN (SELECT dept_id FROM departments)
UNION ALL
SELECT 'department_only', NULL, d.dept_id
FROM departments d WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.dept_id = d.dept_id)
