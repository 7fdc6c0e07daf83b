WITH hours AS (
  -- exact half-up rounding of the mean to 2 places, in integer tenths
  SELECT employee_id,
         CASE WHEN count(hours_worked) > 0 THEN
           ((sum(CAST(hours_worked * 10 AS BIGINT)) * 20 + count(hours_worked)) // (2 * count(hours_worked))) / 100.0
         END AS avg_hours_worked
  FROM assignments GROUP BY employee_id
)
SELECT s.employee_id,
       s.first_name || ' ' || s.last_name AS employee_name,
       s.dept_id, s.salary,
       h.avg_hours_worked,
       CASE WHEN s.dept_id IS NULL OR s.salary IS NULL THEN 1
            ELSE 1 + (SELECT count(*) FROM staff o WHERE o.dept_id = s.dept_id AND o.salary > s.salary) END
         AS salary_rank
FROM staff s LEFT JOIN hours h USING (employee_id)
