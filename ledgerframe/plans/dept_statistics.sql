SELECT d.dept_id, d.dept_name, count(s.employee_id) AS employee_count,
       CASE WHEN count(s.salary) > 0 THEN
         ((sum(CAST(s.salary * 100 AS HUGEINT)) * 2 + count(s.salary)) // (2 * count(s.salary))) / 100.0 END AS avg_salary,
       max(s.salary) AS max_salary, min(s.salary) AS min_salary
FROM departments d LEFT JOIN staff s ON s.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
