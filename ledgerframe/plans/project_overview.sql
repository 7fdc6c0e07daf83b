SELECT p.project_id, p.project_name, p.budget, d.dept_id, d.dept_name, d.location,
       CASE WHEN d.dept_id IS NULL THEN 0 ELSE (SELECT count(*) FROM staff s WHERE s.dept_id = d.dept_id) END AS team_size
FROM projects p LEFT JOIN departments d ON d.dept_id = p.dept_id
