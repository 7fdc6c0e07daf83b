SELECT p.project_id, p.project_name, sum(a.hours_worked) AS total_hours, count(DISTINCT a.employee_id) AS employee_count
FROM assignments a JOIN projects p ON p.project_id = a.project_id
GROUP BY p.project_id, p.project_name
HAVING sum(a.hours_worked) > 150
