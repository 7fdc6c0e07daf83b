SELECT s.employee_id, s.first_name || ' ' || s.last_name AS employee_name, s.salary, s.dept_id,
       d.dept_name, d.location,
       CASE WHEN s.salary > 60000 THEN 'High' WHEN s.salary > 50000 THEN 'Medium' ELSE 'Standard' END AS salary_grade
FROM staff s LEFT JOIN departments d ON d.dept_id = s.dept_id
