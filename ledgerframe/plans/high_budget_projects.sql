SELECT p.project_id, p.project_name, p.budget, d.dept_name,
       CASE WHEN p.budget > 150000 THEN 'critical' ELSE 'standard' END AS budget_status
FROM projects p LEFT JOIN departments d ON d.dept_id = p.dept_id
WHERE p.budget > 75000
