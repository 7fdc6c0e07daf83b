SELECT s.employee_id, s.first_name || ' ' || s.last_name AS employee_name, s.manager_id,
       m.first_name || ' ' || m.last_name AS manager_name
FROM staff s LEFT JOIN staff m ON m.employee_id = s.manager_id
