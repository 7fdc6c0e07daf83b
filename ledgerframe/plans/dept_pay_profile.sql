WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC NULLS FIRST, employee_id) AS rn
  FROM staff
)
SELECT s.dept_id, count(*) AS total_employees, round(avg(s.salary), 2) AS average_salary,
       CASE WHEN s.dept_id IS NULL THEN NULL
            ELSE max(CASE WHEN rn = 1 THEN first_name || ' ' || last_name END) END AS highest_paid_employee,
       greatest(coalesce(max(salary), 100000), 100000) AS adjusted_max_salary,
       least(coalesce(min(salary), 50000), 50000) AS adjusted_min_salary
FROM ranked s GROUP BY s.dept_id
