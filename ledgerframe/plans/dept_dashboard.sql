SELECT d.dept_id, d.dept_name, d.location,
       (SELECT count(*) FROM staff s WHERE s.dept_id = d.dept_id) AS employee_count,
       coalesce((SELECT ((sum(CAST(salary * 100 AS HUGEINT)) * 2 + count(salary)) // (2 * count(salary))) / 100.0
                 FROM staff s WHERE s.dept_id = d.dept_id AND s.salary IS NOT NULL HAVING count(salary) > 0), 0)
         AS avg_salary,
       (SELECT count(*) FROM projects p WHERE p.dept_id = d.dept_id) AS active_projects
FROM departments d
