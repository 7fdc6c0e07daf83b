SELECT d.dept_id, d.dept_name,
       (SELECT count(*) FROM staff s WHERE s.dept_id = d.dept_id) AS total_employees,
       coalesce((SELECT sum(salary) FROM staff s WHERE s.dept_id = d.dept_id), 0) AS total_salaries,
       (SELECT count(*) FROM projects p WHERE p.dept_id = d.dept_id) AS total_projects,
       coalesce((SELECT sum(budget) FROM projects p WHERE p.dept_id = d.dept_id), 0) AS total_project_budget
FROM departments d
