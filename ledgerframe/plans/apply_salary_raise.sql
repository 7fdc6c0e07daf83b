SELECT employee_id, salary AS salary_before,
       CASE WHEN lower(trim(status)) = 'active' AND salary < 50000 THEN round(salary * 1.10, 2) ELSE salary END AS salary_after,
       coalesce(lower(trim(status)) = 'active' AND salary < 50000, false) AS changed
FROM staff
